"""Runs against all stretches and periods of short sequences."""

from __future__ import annotations

import random

import pytest

from bidwatch.llm.periodic_runs import periodic_runs, repair, runs_of


def plain(words, least, repeats):
    """Every stretch that no neighbouring word extends, tried period by period."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        begin = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - begin >= max(least, repeats * period):
                    found.setdefault((begin, i + period), period)
                begin = i + 1
    return sorted(((b, e - b, p) for (b, e), p in found.items()), key=lambda run: (run[0], run[2]))


def made_up_words(rng):
    """An invented sequence of few words, partly periodic."""
    words = []
    for _ in range(rng.randrange(1, 5)):
        base = [rng.randrange(rng.choice([1, 2, 3, 30])) for _ in range(rng.randrange(1, 12))]
        words += (base * rng.randrange(1, 9))[: rng.randrange(1, 70)]
    return words


@pytest.mark.parametrize("least,repeats", [(2, 2), (6, 2), (6, 3), (24, 3)])
def test_same_runs_as_all_periods(least, repeats):
    rng = random.Random(least * repeats)
    for _ in range(400):
        words = made_up_words(rng)
        assert runs_of(words, least, repeats) == plain(words, least, repeats), words


def test_repair_covers_the_sequence():
    words = [0, 1, 2, 3] * 8
    pairs, rest = repair(words)
    assert len(rest) == 1 or len(pairs) > 3
    for left, size, places in pairs:
        assert 0 < left < size
        assert len({tuple(words[at : at + size]) for at in places}) == 1


def test_long_single_word_run():
    assert runs_of([0] * 100_000, 24, 3) == [(0, 100_000, 1)]


def test_texts(spark):
    rng = random.Random(3)
    rows = [(None, "a b\n" * 30), (1, None), (2, " \n"), (2, "x"), (2, "x"), (9, "one " * 23), (10, "One " * 12 + "one " * 24)]
    for key in range(20, 120):
        words = [f"w{w}" for w in made_up_words(rng)]
        rows.append((key, rng.choice(["", " "]) + "".join(w + rng.choice([" ", "\n", "\t "]) for w in words)))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id int, text string, runs int")
    found = periodic_runs(docs).collect()
    assert len(found) == len(rows)
    for row, (key, text) in zip(sorted(found, key=str), sorted(rows, key=lambda r: str(expected(*r))), strict=True):
        assert (row.doc_id, [tuple(r) for r in row.runs], row.collapsed) == expected(key, text)


def expected(key, text):
    words = (text or "").split()
    runs = plain(words, 24, 3)
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return key, runs, " ".join(w for i, w in enumerate(words) if i not in gone)


def test_no_rows(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
