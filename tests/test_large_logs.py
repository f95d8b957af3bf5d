"""What keeps jobs on large bid logs small: narrow shuffles, cut groups, small sketches, many files."""

from __future__ import annotations

import random
import re
import statistics

from pyspark.sql import functions as F

from bidwatch.operators import summaries
from bidwatch.operators.sequence import gap_to_previous
from bidwatch.plans import bids
from bidwatch.sources import bid_log, csv_io

COLUMNS = "bid_id long, bidder_id string, auction string, merchandise string, device string, time long, country string, ip string, url string"


def _log(spark, rows):
    return spark.createDataFrame([(i, b, a, "m", "d", t, "c", f"ip{i % 7}", u) for i, b, a, t, u in rows], COLUMNS)


def test_gaps_move_only_keys_and_times(spark, capsys):
    bids.kept_gaps(_log(spark, [(1, "b", "a", 5, "u")])).explain("formatted")
    moved = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert moved and not any("url#" in columns or "device#" in columns for columns in moved)


def test_gaps_of_groups_cut_by_time(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "a", "a", "b", None]), rng.choice([None, *range(300)])) for i in range(600)]
    df = spark.createDataFrame(rows, "id long, g string, t long")
    got = {r.id: r.gap for r in gap_to_previous(df, ["g"], "t", ["t", "id"], 20, "gap", busy_rows=200).collect()}
    expected = dict.fromkeys(range(600))
    for group in "ab":
        ordered = sorted((t, i) for i, g, t in rows if g == group and t is not None)
        expected |= {i: t - before for (before, _), (t, i) in zip(ordered, ordered[1:])}
    assert got == expected


def test_medians_of_large_and_ordinary_groups(spark, monkeypatch):
    monkeypatch.setattr(summaries, "PIECE_ROWS", 3)
    rng = random.Random(5)
    rows = [(k, rng.choice([7, rng.randrange(1000)])) for k in "aab" for _ in range(2000)] + [("c", 4)] * 99
    df = spark.createDataFrame(rows, "k string, v long")
    found = summaries.grouped_median(df, ["k"], "v", accuracy=50, busy_rows=2500).collect()
    assert {r.k: r.median for r in found} == {k: statistics.median(v for key, v in rows if key == k) for k in "abc"}
    assert len(found) == 3


def test_log_with_few_or_many_copies(spark):
    rows = [(i, None if i % 9 == 0 else f"b{i % 5}", "a", None if i % 11 == 0 else i, "nan") for i in range(100)]
    raw = _log(spark, rows + rows[:30])
    expected = sorted(map(tuple, bid_log.clean_bid_log(raw).collect()))
    for few in (10, 1000):
        assert sorted(map(tuple, bid_log.clean_rarely_repeated(raw, few).collect())) == expected


def test_estimates_of_few_values_are_exact(spark):
    log = _log(spark, [(i, f"b{i % 50}", None if i % 50 == 3 else f"a{i}", i, "u") for i in range(1000)])
    got = {r.bidder_id: r for r in bids.approx_distinct_counts(log).collect()}
    assert len(got) == 50 and got["b3"].no_of_auction_participated == 0
    assert all(r.no_of_auction_participated == 20 for k, r in got.items() if k != "b3")
    assert all(r.no_of_ip == 7 and r.no_of_url == 1 for r in got.values())


def test_large_tables_become_several_csv_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_io, "FILE_ROWS", 10)
    path = str(tmp_path / "table")
    csv_io.write_csv(spark.range(95).coalesce(1), path)
    back = csv_io.csv_scan_text(spark, path)
    assert back.count() == 95 and back.select(F.input_file_name()).distinct().count() == 10
