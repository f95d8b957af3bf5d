"""Leaked questions: exact, with other values, with inconsistent values, and clean text."""

from __future__ import annotations

from bidwatch.llm.decontamination import leaked_questions
from bidwatch.session import Scratch

#: Questions and documents made up for the test.
TRAIN = "If a train leaves Paris at 10 km per hour and meets Anna after 3 hours, how far from Paris is Anna when the train stops?"
OTHER = "If a train leaves Oslo at 25 km per hour and meets Bert after 7 hours, how far from Oslo is Bert when the train stops?"
MIXED = "If a train leaves Oslo at 25 miles"
PLAIN = "which of the following words does not belong with the others in this short list of plain words"


def found(spark, docs, items):
    docs = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string")
    with Scratch(spark) as scratch:
        rows = leaked_questions(docs, spark.createDataFrame(items, "item_id long, text string"), scratch).collect()
    return {(r.doc_id, r.item_id): r for r in rows}


def test_copies_and_changed_values(spark):
    filler = "some words that come before it and mean nothing at all. " * 3
    docs = [
        (1, filler + TRAIN + " " + filler),
        (2, filler + OTHER),
        (3, filler * 20),
        (4, MIXED),
        (5, PLAIN.upper() + "."),
        (6, None),
        (7, ""),
        (8, "word\n\n" + PLAIN.replace(" ", " \t\n") + " | |"),
        (9, "@ # % " * 50),
        (None, TRAIN),
        (2, filler + OTHER),
    ]
    got = found(spark, docs, [(1, TRAIN), (2, PLAIN), (3, "too short"), (4, None), (2, PLAIN), (None, TRAIN)])
    assert set(got) == {(1, 1), (2, 1), (5, 2), (8, 2)}
    assert got[1, 1].changed_slots == 0 and got[1, 1].matched_percent == 100 and got[1, 1].start_word == 33
    assert got[2, 1].changed_slots == 4 and got[2, 1].matched_percent == 100
    assert got[8, 2].start_word == 1


def test_inconsistent_values_do_not_count(spark):
    item = " ".join(f"has 5 apples and w{i} gives the boy" if i % 2 else "has 5 apples then he" for i in range(4))
    swapped = item
    for value in "6789":
        swapped = swapped.replace(" 5 ", f" {value} ", 1)
    same = found(spark, [(1, item.replace(" 5 ", " 6 ")), (2, swapped)], [(1, item)])
    assert same[1, 1].matched_percent == 100
    assert (2, 1) not in same or same[2, 1].matched_percent < 100


def test_short_questions(spark):
    """Questions and documents made up for the test."""
    items = [(1, "What is the capital city of Australia?"), (2, "Why is it so?"), (3, "12 + 30"), (4, "?!"), (5, "Who sings the old song on the hill?")]
    docs = [
        (1, "They asked: What is the capital city of Australia? Nobody knew."),
        (2, "What is the capital village of Australia? And why is it so? ?!"),
        (3, "On the board he wrote: 12 + 30."),
        (4, "He wrote 13 + 31 on the board."),
        (5, "One more. Who sings the old song on the hill? Nobody."),
    ]
    assert set(found(spark, docs, items)) == {(1, 1), (2, 2), (3, 3), (5, 5)}


def test_names_that_begin_sentences(spark):
    """A question made up for the test, with another name at each distance from the start of the document."""
    tom = "Tom has 5 apples. Tom eats 2 apples. Tom buys 3 more. How many has Tom?"
    docs = [(k, "so " * k + "it goes. " + tom.replace("Tom", "Anna")) for k in range(4)]
    got = found(spark, docs, [(1, tom)])
    assert {k: (r.matched_percent, r.changed_slots) for k, r in got.items()} == {(k, 1): (100, 1) for k in range(4)}


def test_changes_close_together(spark):
    """Random words made up for the test: only runs of eight are unchanged, wherever the question begins."""
    words = [f"w{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(45)]
    other = ["x" if k % 12 >= 8 else w for k, w in enumerate(words)]
    docs = [(k, "so " * k + " ".join(other)) for k in range(4)]
    assert set(found(spark, docs, [(1, " ".join(words))])) == {(k, 1) for k in range(4)}


def test_no_rows(spark):
    assert found(spark, [], [(1, TRAIN)]) == {} == found(spark, [(1, TRAIN)], [])
