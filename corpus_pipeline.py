"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it
keeps, with their columns; the last returns the mix. Rows without a doc_id are
compared with no other document and no benchmark, so only the quality rules drop them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwatch.llm import decontamination, mixing, near_dups, near_passages, quality
from bidwatch.llm.queries import documents, labels
from bidwatch.plans.tables import table_path
from bidwatch.session import Scratch


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or mostly boilerplate."""
    return quality.good_documents(docs, quality.train_field(docs, labels(spark, data_dir)))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies."""
    others = near_dups.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(others, "doc_id", "left_anti")


def shared_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the passages that a document with a smaller doc_id has nearly the same."""
    with Scratch(spark) as scratch:
        found = scratch.save(near_passages.near_passages(docs, scratch, repeats=True), "near-passages", last=True)
    return near_passages.cut_passages(docs, found)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark questions."""
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    with Scratch(spark) as scratch:
        found = decontamination.leaked_questions(docs, items, scratch)
        leaked = scratch.save(found.select("doc_id").distinct(), "leaked", last=True)
    return docs.join(leaked, "doc_id", "left_anti")


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in the mix: how many of their words it takes, repeats counted, and where they first come.

    Rows that repeat a doc_id each get the words of all of them; so do rows without one.
    Columns of the documents named ``first_slot`` or ``taken`` are replaced.
    """
    docs = docs.drop("first_slot", "taken")
    with Scratch(spark) as scratch:
        _, mix = mixing.mix_sources(docs, scratch)
    taken = mix.groupBy("doc_id").agg(F.min("slot").alias("first_slot"), F.sum("words").alias("taken"))
    taken = taken.withColumnRenamed("doc_id", "_taken_id")
    return docs.join(taken, F.col("doc_id").eqNullSafe(F.col("_taken_id"))).drop("_taken_id")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("shared passages", shared_passages),
    ("benchmark leaks", benchmark_leaks),
    ("source mix", source_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each on what the last one wrote."""
    docs = documents(spark, data_dir)
    with Scratch(spark) as scratch:
        for name, stage in STAGES:
            docs = scratch.save(stage(spark, docs, data_dir), name.replace(" ", "-"), last=name == STAGES[-1][0])
    return docs
