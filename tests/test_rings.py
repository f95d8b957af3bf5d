"""Account rings against a plain graph search."""

from __future__ import annotations

import os
import random

import pytest

from bidwatch.functions.columns import MISSING_TOKENS
from bidwatch.plans import tables
from bidwatch.plans.rings import account_rings, account_rings_job
from bidwatch.session import Scratch


def plain(rows):
    """Follow shared values from each bidder in turn."""
    holders, own, outcome = {}, {}, {}
    for bidder, account, address, label in rows:
        outcome[bidder] = label if label in (0.0, 1.0) else outcome.get(bidder)
        for kind, value in (("account", account), ("address", address)):
            if value is not None and value not in MISSING_TOKENS:
                holders.setdefault((kind, value), set()).add(bidder)
                own.setdefault(bidder, set()).add((kind, value))
    found, seen = set(), set()
    for bidder in sorted(own):
        ring, open_ = set(), [bidder]
        while open_:
            now = open_.pop()
            if now not in seen:
                seen.add(now)
                ring.add(now)
                open_ += [other for value in own[now] for other in holders[value]]
        labels = [outcome[b] for b in ring if outcome[b] is not None]
        if len(ring) > 1:
            found.update((b, min(ring), len(ring), len(labels), int(sum(labels))) for b in ring)
    return found


def test_made_up_rosters(spark):
    rng = random.Random(7)
    values = [None, "NA", "", *map(str, range(90))]
    rows = [(f"b{rng.randrange(120):03}", rng.choice(values), rng.choice(values), rng.choice([0.0, 1.0])) for _ in range(90)]
    rows = list({r[0]: r for r in rows}.values())
    rows += [(f"c{i:03}", "many", None, None) for i in range(60)] + rows[:5]
    half = len(rows) // 2
    schema = "bidder_id string, payment_account string, address string"
    train = spark.createDataFrame(rows[:half], schema + ", outcome double")
    test = spark.createDataFrame([r[:3] for r in rows[half:]], schema)
    with Scratch(spark) as scratch:
        got = {tuple(r) for r in account_rings(train, test, scratch).collect()}
    assert got == plain(rows[:half] + [(*r[:3], None) for r in rows[half:]])


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_given_rosters(spark, sf001, size):
    data_dir = os.path.join(os.path.dirname(sf001), size)
    train = tables.raw_train_roster(spark, data_dir).select("bidder_id", "payment_account", "address", "outcome").collect()
    test = tables.raw_test_roster(spark, data_dir).select("bidder_id", "payment_account", "address").collect()
    got = [tuple(r) for r in account_rings_job(spark, data_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == plain([tuple(r) for r in train] + [(*r, None) for r in test])
