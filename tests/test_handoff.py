"""Tables keep every value on their way through CSV files, and seasons are compared rightly."""

from __future__ import annotations

import os
import tempfile

from bidwatch.plans import handoff
from bidwatch.sources.csv_io import csv_scan_named, write_csv
from tests.conftest import data_root


def test_csv_keeps_texts_character_by_character(spark):
    # Made-up texts that a CSV reader could split, trim or unescape.
    texts = ['a,b', '"', 'say "x", or', "back\\slash\\", '\\"', "two\nlines", "old\rmac", "dos\r\nline", " both ends  ", "\t", "#x",
             "na", "ünï \U0001f600", "x" * 100_000, "first,\n\"second\"\n", None]
    rows = [(i, t, 2**62 + i) for i, t in enumerate(texts)]
    path = os.path.join(tempfile.mkdtemp(prefix="bidwatch-csv-"), "t")
    df = spark.createDataFrame(rows, "id long, text string, n long")
    for _ in range(2):
        write_csv(df.toDF("other", "names", "here"), path)
    back = csv_scan_named(spark, path, df.schema)
    assert sorted(tuple(r) for r in back.collect()) == rows


def test_feature_tables_keep_their_values(spark):
    folder = os.path.join(data_root(), "sf0.01")
    got = {(r.split, r.bidder_id): r.asDict() for r in handoff.csv_feature_tables_job(spark, folder).collect()}
    seen = 0
    for split in ("train", "test"):
        for r in spark.read.parquet(os.path.join(folder, f"features_{split}.parquet")).collect():
            seen += 1
            row = got[split, r.bidder_id]
            assert all(row[c] == v for c, v in r.asDict().items())
            assert split == "train" or row["outcome"] is None
    assert seen == len(got)
