"""Licence notices in documents, found by ordered signature rules.

Everything happens within a row, in built-in functions: no document leaves its
partition. A cheap pattern first passes over the whole text; only texts that
may hold a notice are split into words and compared with the rules whose
keyword they contain.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidwatch.llm.license_rules import as_rows

WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: No rule can match a text without one of these.
HINT = (
    r"(?i)licen[cs]e|cc[^0-9a-z]+by|cc0|creative|commons|hereby|redistribut|endorse|advertising|misrepresented"
    r"|unencumbered|domain|reserved|proprietary|released|distributed|available|published|provided"
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

RULE = "struct<label:string,keyword:string,pattern:string,priority:int,score:double,base:boolean,place:int>"


def _spaces(text: str) -> str:
    return f"(length({text}) - length(replace({text}, ' ', '')))"


#: Each match of each rule as the places of its words. A match is put between two control characters, which
#: no word holds; the spaces before it number its first word.
MATCHES = f"""
flatten(transform(rules, r -> flatten(transform(
  array(split(regexp_replace(spaced, concat('(?<= )(?:', r.pattern, ')(?= )'), '\u0001$0\u0002'), '\u0001')),
  pieces -> flatten(transform(
    array(transform(pieces, piece -> {_spaces("piece")})),
    gone -> transform(slice(pieces, 2, greatest(size(pieces) - 1, 0)), (piece, i) -> named_struct(
      'start', aggregate(slice(gone, 1, i + 1), 0, (sum, n) -> sum + n) - 1,
      'words', {_spaces("substring_index(piece, '\u0002', 1)")} + 1,
      'rule', r))))))))
"""
#: Longer matches before those inside them; of equal ones the preferred rule first.
ORDERED = """
array_sort(matches, (x, y) -> cast(case
  when x.start <> y.start then sign(x.start - y.start)
  when x.words <> y.words then sign(y.words - x.words)
  when x.rule.priority <> y.rule.priority then sign(x.rule.priority - y.rule.priority)
  else sign(x.rule.place - y.rule.place) end as int))
"""
#: In that order a match lies in an earlier one if that ends no sooner. ends[p]: the furthest end at priority p or better.
LABELLED = """
aggregate(
  matches,
  named_struct('ends', array_repeat(0, 8), 'labels', cast(array() as array<string>), 'score', 0D),
  (seen, m) -> if(
    not m.rule.base and m.start + m.words <= seen.ends[m.rule.priority],
    seen,
    named_struct(
      'ends', transform(seen.ends, (end, p) -> if(p >= m.rule.priority, greatest(end, m.start + m.words), end)),
      'labels', array_union(seen.labels, array(m.rule.label)),
      'score', greatest(seen.score, m.rule.score))))
"""


def _joined(labels: str) -> Column:
    return F.coalesce(F.array_join(F.array_sort(labels), ","), F.lit(""))


def license_notices(docs: DataFrame) -> DataFrame:
    """Find the licences that each document names.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are
    runs of digits, letters and characters beyond ASCII; A-Z count as a-z.
    Returns a row per input row: ``doc_id``; ``n_words``; ``n_base``,
    ``first_word`` and ``last_word``: how often the base phrases occur, and where
    the first and the last begin (words from 0, else null); ``base_labels`` and
    ``labels``: without and with the other rules, distinct, sorted and joined by
    commas; ``score``: of the surest rule that matched, 0 to 1.

    A match inside another whose rule has the same or a better priority is
    dropped, but base phrases always count. Null and empty texts have no words
    and no labels.
    """
    table = as_rows()
    keywords = sorted({row["keyword"] for row in table})
    text = F.coalesce("text", F.lit(""))
    words = F.trim(F.regexp_replace(F.translate(text, UPPER, LOWER), BETWEEN, " "))
    rows = docs.select(
        "doc_id",
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
        F.when(text.rlike(HINT), F.concat(F.lit(" "), words, F.lit(" "))).alias("spaced"),
    )
    present = F.array_intersect(F.split("spaced", " "), F.array(*map(F.lit, keywords)))
    every = F.from_json(F.lit(json.dumps(table)), f"array<{RULE}>")
    rows = rows.withColumn("present", present).withColumn(
        "rules", F.when(F.size("present") > 0, F.filter(every, lambda r: F.array_contains("present", r["keyword"])))
    )
    rows = rows.withColumn("rules", F.expr("filter(rules, r -> spaced rlike concat(' (?:', r.pattern, ') '))"))
    rows = rows.withColumn("matches", F.expr(f"if(size(rules) > 0, {MATCHES}, null)"))
    rows = rows.withColumn("matches", F.expr(ORDERED)).withColumn("found", F.expr(LABELLED))
    starts = F.expr("transform(filter(matches, m -> m.rule.base), m -> cast(m.start as long))")
    base = F.expr("array_distinct(transform(filter(matches, m -> m.rule.base), m -> m.rule.label))")
    rows = rows.withColumns({"starts": starts, "base": base})
    return rows.select(
        "doc_id",
        "n_words",
        F.coalesce(F.size("starts"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min("starts").alias("first_word"),
        F.array_max("starts").alias("last_word"),
        _joined("base").alias("base_labels"),
        _joined("found.labels").alias("labels"),
        F.coalesce("found.score", F.lit(0.0)).alias("score"),
    )
