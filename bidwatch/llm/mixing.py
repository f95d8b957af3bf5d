"""Mixing text sources to target weights, by a low-discrepancy schedule.

Each source's documents, shuffled, form a stream of words that is cut into
blocks of equal length. A golden-ratio sequence deals the blocks of all sources
over the slots of the mix, so that every stretch of it holds each source in
proportion. All steps are DataFrame operations on rows without text.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidwatch.operators.ranking import running_totals
from bidwatch.session import Scratch

WORD = r"[^\x20\x09-\x0D]+"
#: Slots that one task lists at a time.
CHUNK = 1 << 16


def source_targets(sizes: DataFrame, weights: Sequence[int], percent: int, repeats: int) -> DataFrame:
    """How many words the mix takes from each source.

    ``sizes`` has ``source`` and ``size``. Sources in code-point order, null
    last, get ``weights`` in turn and share ``percent`` of all words by weight.
    No target exceeds ``repeats`` times its source; what is above goes to the
    others by weight. Returns ``source, number, source_size, target``.
    """
    everything = Window.partitionBy()
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rows = totals.withColumn("number", F.row_number().over(everything.orderBy(F.asc_nulls_last("source"))) - 1)
    rows = rows.withColumns(
        {
            "weight": F.get(F.array(*map(F.lit, weights)), F.col("number") % len(weights)).cast("double"),
            "most": F.col("source_size") * F.lit(repeats),
        }
    ).withColumn("reach", F.col("most") / F.col("weight"))
    # In order of reach, the sources before the first that the level leaves below its bound are full.
    order = everything.orderBy("reach", "number")
    full = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    share = F.sum("source_size").over(everything) * F.lit(percent) / 100.0 - full
    level = share / F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = rows.withColumn("level", level)
    first = F.min(F.when(F.col("reach") > F.col("level"), F.struct("reach", "number", "level"))).over(everything)
    target = F.coalesce(F.least(F.col("most").cast("double"), first["level"] * F.col("weight")), F.col("most").cast("double"))
    return rows.select("source", F.col("number").cast("long").alias("number"), "source_size", target.alias("target"))


def _schedule(targets: DataFrame, block: int) -> DataFrame:
    """The slot of every block: ``number, rank, slot``, ranked by slot in each source.

    All slots are numbered source by source; number u goes to slot u * step
    modulo their count, with a step near the golden ratio's share of the count
    and without a common divisor, so each slot is used once.
    """
    ends = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    counts = targets.select("number", F.ceil(F.floor("target") / F.lit(block)).alias("blocks")).where("blocks > 0")
    counts = counts.withColumn("first", F.coalesce(F.sum("blocks").over(ends), F.lit(0)))
    total = counts.agg(F.sum("blocks")).first()[0] or 1
    step = next(s for s in range(max(1, round(total * 0.6180339887498949)), 0, -1) if gcd(s, total) == 1)
    chunks = counts.withColumn("chunk", F.explode(F.expr(f"sequence(0L, (blocks - 1) div {CHUNK})")))
    dealt = chunks.repartition("number", "chunk").select(
        "number",
        F.expr(f"explode(sequence(first + chunk * {CHUNK}, first + least(blocks, (chunk + 1) * {CHUNK}) - 1))").alias("u"),
    )
    slot = F.expr(f"cast(cast(u as decimal(19, 0)) * cast({step} as decimal(19, 0)) % {total} as long)")
    slots = dealt.select("number", slot.alias("slot"), F.lit(1).alias("one"))
    ranked = running_totals(slots, ["number"], ["slot"], ["one"], F.expr(f"slot div {CHUNK}"))
    return ranked.select("number", (F.col("cum_one") - 1).alias("rank"), "slot")


def mix_sources(
    docs: DataFrame,
    scratch: Scratch,
    weights: Sequence[int] = (5, 2, 1),
    percent: int = 150,
    repeats: int = 2,
    block: int = 4096,
) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of ``docs`` (``doc_id, text, source``; other columns are ignored).

    Returns two tables. The first has a row per document: ``doc_id, size``
    (words), ``source_size``, ``target`` (of its source, in words), ``taken``
    (words in the mix, repeats counted). The second is the mix in pieces:
    ``slot, doc_id, from_word, words``; reading it by slot gives the mix.

    A source's stream is repeated until its target, ``repeats`` times at most,
    and the last piece is cut there. Null or empty texts have size 0 and are
    not taken; a null source is a source; rows that repeat a doc_id or lack one
    are documents of their own. Equal input gives an equal mix.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    sizes = scratch.save(docs.select("doc_id", "source", size.alias("size")), "sizes")
    targets = scratch.save(source_targets(sizes, weights, percent, repeats), "targets")
    rows = sizes.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    shuffled = F.xxhash64("doc_id", "size")
    placed = running_totals(
        rows.where("size > 0").withColumn("order", shuffled), ["number"], ["order", "doc_id"], ["size"], F.expr("`order` >> 52")
    ).withColumn("offset", F.col("cum_size") - F.col("size"))
    placed = scratch.save(placed.select("doc_id", "size", "number", "source_size", "target", "offset"), "placed")
    turns = placed.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    turns = turns.withColumn("start", F.col("turn") * F.col("source_size") + F.col("offset")).withColumn(
        "stop", F.least(F.col("start") + F.col("size"), F.floor("target"))
    )
    pieces = turns.where("start < stop").withColumn("rank", F.expr(f"explode(sequence(start div {block}, (stop - 1) div {block}))"))
    begin = F.greatest("start", F.col("rank") * block)
    pieces = pieces.select(
        "number", "rank", "offset", "doc_id", (begin - F.col("start")).alias("from_word"),
        (F.least("stop", (F.col("rank") + 1) * block) - begin).alias("words"),
    )
    mix = scratch.save(pieces.join(_schedule(targets, block), ["number", "rank"]), "mix", last=True)
    taken = mix.groupBy("number", "offset").agg(F.sum("words").alias("taken"))
    whole = placed.join(taken, ["number", "offset"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )
    empty = rows.where("size = 0").select("doc_id", "size", "source_size", "target", F.lit(0).cast("long").alias("taken"))
    return scratch.save(whole.unionAll(empty), "taken", last=True), mix.select("slot", "doc_id", "from_word", "words")
