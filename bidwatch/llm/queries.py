"""The corpus queries: each reads whole tables of one folder and applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from bidwatch.llm import decontamination, licenses, mixing, near_dups, near_passages, quality, suffixes, tokens, toxicity, warc
from bidwatch.plans.tables import table_path
from bidwatch.session import Scratch, scratch_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names."""
    return licenses.license_notices(documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold benchmark questions, and which."""
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    with Scratch(spark) as scratch:
        found = decontamination.leaked_questions(documents(spark, data_dir), items, scratch)
        return scratch.save(found, "leaks", last=True)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    with Scratch(spark) as scratch:
        return mixing.mix_sources(documents(spark, data_dir), scratch)[0]


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's near-duplicate group and whether it is the one to keep."""
    return near_dups.near_duplicates(documents(spark, data_dir))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "labels"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality counts and verdict, by a field fitted to the labels."""
    docs = documents(spark, data_dir)
    return quality.quality_verdicts(docs, quality.train_field(docs, labels(spark, data_dir)))


def near_shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The passages that documents share with small changes, and where."""
    with Scratch(spark) as scratch:
        return scratch.save(near_passages.near_passages(documents(spark, data_dir), scratch), "near-passages", last=True)


def web_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page as a capture, read the archives back and tell what each record holds."""
    with Scratch(spark) as scratch:
        path = scratch_path(spark, "archives")
        scratch.paths.append(path)
        warc.write_captures(spark.read.parquet(table_path(data_dir, "pages")), path)
        captures = warc.assemble_captures(warc.read_records(spark, path, payloads=False), scratch)
        return scratch.save(
            captures.selectExpr(
                "page_id", "response.payload_bytes", "response.payload_digest", "response.kind as record_type", "refers_to"
            ),
            "capture-digests",
            last=True,
        )


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's tokens, and whether they exceed a context of 1,024.

    ``tokenizer`` is a file in the folder that TOKENIZER_DIR names, unless given.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = tokens.token_counts(documents(spark, data_dir), path)
    return counts.selectExpr("doc_id", "n_bytes", "n_tokens", "n_tokens > 1024 as over_limit", "fitting_chars")


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's expected severity, by a model fitted to the labels."""
    docs = documents(spark, data_dir)
    return toxicity.toxicity(docs, toxicity.train_severity(docs, labels(spark, data_dir)))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The passages that documents share word for word, and where."""
    with Scratch(spark) as scratch:
        return scratch.save(suffixes.shared_passages(documents(spark, data_dir), scratch), "shared-passages", last=True)
