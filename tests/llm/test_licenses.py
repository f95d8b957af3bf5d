"""Licence notices: base phrases against a plain count, rules on known notices."""

from __future__ import annotations

import re

import pytest

from bidwatch.llm.license_rules import rules
from bidwatch.llm.licenses import license_notices

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def plain(text):
    """Word count, base places and labels, by comparing words at every place."""
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places, labels = [], set()
    for phrase, label in PHRASES.items():
        parts = phrase.split()
        for i in range(len(words)):
            if words[i : i + len(parts)] == parts:
                places.append(i)
                labels.add(label)
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


#: Notices made up for the test, with labels that must be among those found.
NOTICES = [
    ("Released under the MIT License.", {"mit"}),
    ("x Licensed under the Apache License, Version 2.0. y", {"apache-2"}),
    ("Licensed under CC BY-NC 4.0.", {"cc-by-nc", "cc-by-nc-4.0"}),
    ("This work is licensed under the GNU General Public License, version 3.", {"gpl-3"}),
    ("SPDX-License-Identifier: MPL-2.0", {"mpl-2"}),
    ("GPLv3", set()),
    ("cc_by nc CC-BY\nNC, under the  MIT license under the mit license", {"mit", "cc-by-nc"}),
    ("Under the MİT License, apache license version 20", {"apache"}),
    ("mit der Zeit", set()),
    ("All rights reserved.", {"all-rights-reserved"}),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software", {"mit"}),
    ("the mit license " * 300, {"mit"}),
    ("$1 \\ under the mit license $0", {"mit"}),
    ("", set()),
    (None, set()),
    ("Ünder thé 1 2", set()),
]


def test_base_phrases_and_rules(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, (t, _) in enumerate(NOTICES)], "doc_id long, text string, labels string")
    for r in license_notices(docs).collect():
        text, labels = NOTICES[r.doc_id]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain(text), text
        found = set(r.labels.split(",")) - {""}
        assert labels <= found and set(r.base_labels.split(",")) - {""} <= found, (text, found)
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(found)
        assert labels or not found, (text, found)


def test_shorter_match_inside_a_better_one_is_dropped(spark):
    docs = spark.createDataFrame([(1, "licensed under the gnu general public license version 3 or later")], "doc_id long, text string")
    assert license_notices(docs).first().labels == "gpl-3"


def test_no_rows_and_rule_table(spark):
    assert license_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert len(rules()) > 300
    for rule in rules():
        re.compile(rule.pattern)
    assert all(re.search(rf"\b{rule.keyword}\b", re.sub(r"\(\?:|[?)]", "", rule.pattern)) for rule in rules()), "keyword outside pattern"


@pytest.mark.parametrize("label", ["gpl-2", "lgpl-2.1", "epl-2", "zpl-2.1"])
def test_versions_have_rules(label):
    assert any(rule.label == label for rule in rules())
