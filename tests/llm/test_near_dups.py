"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from bidwatch.llm.near_dups import near_duplicates


def plain_groups(rows):
    """Component and set size of each document, from all pairs of sets."""
    sets = {}
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        sets[key] = grams
    best = {key: key for key in sets}
    changed = True
    while changed:
        changed = False
        for a, one in sets.items():
            for b, two in sets.items():
                if one and two and 100 * len(one & two) >= 75 * len(one | two) and best[a] < best[b]:
                    best[b] = best[a]
                    changed = True
    return {key: (len(sets[key]), best[key], best[key] == key) for key in sets}


def made_up_texts(seed=5, groups=25):
    """Invented texts, each with edited copies; some edits are too many for a link."""
    rng = random.Random(seed)
    rows = []
    for _ in range(groups):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([8, 60, 200]))]
        for _ in range(rng.randrange(1, 9)):
            words = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 12)):
                words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
            rows.append(" ".join(words))
    rng.shuffle(rows)
    return rows


ODD = [None, "", " \t\n", "one", "One", "two words", "a b c d e", "A B  c\nd e", "é É", "É É", "x" * 20000, "a a a a a a a a"]


def test_same_groups_as_all_pairs(spark):
    rows = list(enumerate(made_up_texts() + ODD))
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in rows], "doc_id long, text string, component_id string, kept int")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == plain_groups(rows)


def test_no_rows_and_no_key(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    docs = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f")], schema)
    assert [tuple(r) for r in near_duplicates(docs).collect()] == [(3, 2, 3, True)] * 2
