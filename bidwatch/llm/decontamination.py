"""Benchmark questions inside documents, also with other numbers, names and units.

Texts become templates, in which typed placeholders stand for what a copy may
change. Windows of template words are joined by hash; where one agrees, the
whole question is compared word by word, and a changed value counts only if it
is changed the same way throughout. All steps are built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidwatch.session import Scratch

#: Shorter questions are looked up as a whole, and all their words must agree.
WINDOW = 8
#: So many template words in a row give a question away, whatever its length.
RUN = 13
NUMBER, NAME, UNIT = "#", "@", "%"
UNITS = (
    "mm|cm|m|km|inch|inches|foot|feet|yards?|miles?|mg|g|kg|grams?|tons?|pounds?|ounces?|ml|l|lit(?:re|er)s?|gallons?"
    "|ms|s|seconds?|min|minutes?|h|hours?|days?|weeks?|months?|years?|cents?|dollars?|euros?|percent|degrees?|watts?|volts?"
    "|mph|kmh|metres?|meters?|kilometres?|kilometers?|kilograms?"
)
#: Words that begin a sentence without being a name.
OPENERS = (
    "A|About|After|All|Also|An|And|Another|Any|Are|As|At|Because|Before|Both|But|By|Calculate|Can|Choose|Compute|Could|Did|Do|Does"
    "|During|Each|Either|Every|Explain|Find|For|From|Give|Given|Had|Has|Have|He|Her|Here|His|How|However|If|In|Into|Is|It|Its|Let"
    "|Many|Most|My|Name|No|Not|Now|Of|On|Once|One|Only|Or|Our|Over|She|Should|Since|So|Some|Suppose|That|The|Their|Then|There"
    "|These|They|This|Those|To|Under|Until|Was|We|Were|What|When|Where|Which|While|Who|Whose|Why|Will|With|Would|You|Your"
)


def plain_words(text: Column) -> Column:
    """The text with single spaces between its words."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "))


def values(plain: Column) -> Column:
    """The words as they are, without the punctuation around them."""
    marks = r"[!\"'(),.:;?\[\]{}]+"
    return F.split(F.regexp_replace(plain, rf"(?<![^ ]){marks}|{marks}(?![^ ])", ""), " ")


def template(plain: Column) -> Column:
    """Placeholders for names, numbers and their units; other words in lower case
    and without punctuation. As many spaces stay as there were, so words keep their
    places, though some may be empty. Names are words with a capital, at the start
    of a sentence only if they aren't among the usual openers. That doesn't depend
    on the rest of the text, so a question has the same template in any document.

    Each pattern begins with the rarest thing it needs, which keeps it fast.
    """
    opener = "|".join(f"(?<={word[0]}){word[1:]}" for word in OPENERS.split("|"))
    opening = rf"(?<![^ \"'(].)(?!(?:{opener})(?![\p{{L}}-]))(?=\p{{Ll}})"
    named = F.regexp_replace(plain, rf"\p{{Lu}}(?:(?<=[\p{{Ll}},;] .)|{opening})[\p{{L}}'-]*", NAME)
    numbered = F.regexp_replace(named, r"[0-9]+(?:[.,:/][0-9]+)*", NUMBER)
    measured = F.regexp_replace(numbered, rf"{NUMBER}( ?)(?:{UNITS})(?![\p{{L}}{NUMBER}])", rf"{NUMBER}$1{UNIT}")
    return F.lower(F.regexp_replace(measured, r"[!-\"&-/:-?\[-`{-~]+", ""))


def _hashes(words: str, length: int = WINDOW) -> Column:
    """Hashes of the windows of ``length`` words that begin at every word."""
    return F.expr(
        f"if(size({words}) < {length}, array(), transform(sequence(0, size({words}) - {length}),"
        f" i -> xxhash64(slice({words}, i + 1, {length}))))"
    )


def _question_windows(items: DataFrame) -> DataFrame:
    """Every window of each question, but those that are mostly placeholders; of a short question, all of it."""
    rows = items.select("item_id", "template", F.posexplode_outer(_hashes("template")).alias("item_at", "window"))
    literal = f"size(filter(slice(template, item_at + 1, {WINDOW}), w -> w not in ('{NUMBER}', '{NAME}', '{UNIT}')))"
    long = rows.where(f"{literal} >= {WINDOW // 2}").select("window", "item_id", "item_at")
    short = items.where(F.size("template") < WINDOW).select(F.xxhash64("template").alias("window"), "item_id", F.lit(0).alias("item_at"))
    return long.unionAll(short)


def leaked_questions(docs: DataFrame, benchmark: DataFrame, scratch: Scratch, percent: int = 50) -> DataFrame:
    """Find the documents that hold benchmark questions.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored. Returns a row per document and question
    found in it: ``doc_id``, ``item_id``, ``start_word`` (of its first place),
    ``matched_percent`` of the question's words and ``changed_slots``, how many of
    its numbers, names and units have other values. A question counts as found if
    ``percent`` of its words agree in place, or 13 in a row. Of a question of fewer
    than 8 words all must agree, and where most are numbers, names and units, with
    the same values.

    Null or empty texts, questions without letters or digits and rows without an id
    match nothing; repeated rows count once. The windows of the questions are
    broadcast only if Spark finds the saved table small enough, else both sides
    are shuffled.
    """
    items = benchmark.where("item_id is not null").select("item_id", plain_words(F.col("text")).alias("plain")).distinct()
    items = items.select("item_id", values(F.col("plain")).alias("item_words"), F.split(template(F.col("plain")), " ").alias("template"))
    items = scratch.save(items.where("exists(template, word -> word <> '')"), "questions")
    windows = scratch.save(_question_windows(items), "question-windows")
    short = items.select(F.size("template").alias("n")).where(F.col("n") < WINDOW).distinct().collect()
    docs = docs.where("doc_id is not null").select("doc_id", plain_words(F.col("text")).alias("plain"))
    told = docs.select("doc_id", F.split(template(F.col("plain")), " ").alias("words"))
    # The outer form keeps Spark from filtering on the windows first, for which it would make the template anew each time.
    lengths = F.array(*(_hashes("words", n) for n in [WINDOW, *sorted(row.n for row in short)]))
    told = told.select("doc_id", F.explode_outer(lengths).alias("hashes"))
    told = told.select("doc_id", F.posexplode_outer("hashes").alias("at", "window"))
    shift = (F.col("at") - F.col("item_at")).alias("shift")
    hits = scratch.save(told.join(windows, "window").select("doc_id", "item_id", shift).distinct(), "window-hits")

    pairs = docs.join(hits, "doc_id").join(items, "item_id")
    split = pairs.select(
        "doc_id",
        "item_id",
        "shift",
        "item_words",
        "template",
        values(F.col("plain")).alias("doc_words"),
        F.split(template(F.col("plain")), " ").alias("doc_template"),
    )
    # Saved, so that the template is made once per text and not within the comparison of each word.
    pairs = scratch.save(split, "compared-texts")
    # Words of the question beside those of the document at the same distance; a document's missing words are null.
    aligned = F.expr(
        "transform(template, (word, i) -> named_struct('same', coalesce(word = get(doc_template, i + shift), false),"
        f" 'slot', word rlike '[{NUMBER}{NAME}{UNIT}]', 'own', item_words[i], 'theirs', get(doc_words, i + shift)))"
    )
    pairs = pairs.select("doc_id", "item_id", "shift", aligned.alias("aligned"))
    slots = F.expr("array_distinct(transform(filter(aligned, a -> a.same and a.slot), a -> struct(a.own, a.theirs)))")
    pairs = pairs.withColumn("slots", slots)
    agrees = F.expr(
        "transform(aligned, a -> a.same and (not a.slot or size(filter(slots, s -> s.own = a.own)) = 1))"
    )
    pairs = pairs.withColumn("agrees", agrees)
    share = F.expr("100.0D * size(filter(agrees, a -> a)) / size(agrees)")
    in_a_row = F.expr("array_join(transform(agrees, a -> if(a, '1', '0')), '')").rlike(f"1{{{RUN}}}")
    changed = F.expr("size(filter(slots, s -> s.own <> s.theirs))")
    length, telling = F.size("aligned"), F.expr("2 * size(filter(aligned, a -> not a.slot)) >= size(aligned)")
    whole = (share == 100) & (telling | (changed == 0))
    enough = F.when(length < WINDOW, whole).otherwise((share >= percent) | in_a_row)
    found = pairs.select("doc_id", "item_id", "shift", share.alias("share"), enough.alias("enough"), changed.alias("changed"))
    return (
        found.where("enough")
        .groupBy("doc_id", "item_id")
        .agg(
            F.min(F.greatest("shift", F.lit(0))).cast("long").alias("start_word"),
            F.max("share").alias("matched_percent"),
            F.min("changed").alias("changed_slots"),
        )
    )
