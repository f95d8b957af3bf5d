"""Document fingerprints by winnowing.

Of the hashes of a text's word grams, the smallest in each window of neighbouring
grams is kept, the rightmost of equal ones. Any passage of ``gram + window - 1``
words that two texts share has a window of its own, so both keep the same hash for
it. The places of the hashes tell where the passage stands.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidwatch.llm.words import BLANKS

#: Low bits that hold a gram's place while the smallest hash is looked for; no text has more words.
PLACE = (1 << 28) - 1


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute a value once per row for an expression that uses it often."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def sliding_minima(values: Column, width: int) -> Column:
    """The smallest of every ``width`` neighbouring values, or of all if there are fewer."""
    shifts, done = [], 1
    while done < width:
        shifts.append(min(done, width - done))
        done += shifts[-1]

    def nearer(values: Column, shift: Column) -> Column:
        step = F.least(shift, F.size(values) - 1)
        kept = F.slice(values, F.lit(1), F.size(values) - step)
        return F.transform(kept, lambda value, i: F.least(value, F.get(values, i + step)))

    return F.aggregate(F.array(*map(F.lit, shifts)), values, nearer) if shifts else values


def fingerprint(text: Column, gram: int = 5, window: int = 8) -> Column:
    """The kept hashes of a text, as an array of ``hash`` and ``word``, the number of the gram's first word."""
    blanks = BLANKS.decode()
    bare = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(blanks))

    def kept(words: Column) -> Column:
        def hashed(i: Column) -> Column:
            return F.xxhash64(*(F.get(words, i + k) for k in range(gram)))

        last = F.greatest(F.size(words) - gram, F.lit(0))
        marked = F.transform(
            F.sequence(F.lit(0), last), lambda i: hashed(i).bitwiseAND(F.lit(~PLACE)).bitwiseOR(F.lit(PLACE) - i)
        )
        places = F.transform(
            F.array_distinct(sliding_minima(marked, window)), lambda v: (F.lit(PLACE) - v.bitwiseAND(F.lit(PLACE))).cast("int")
        )
        return F.transform(places, lambda i: F.struct(hashed(i).alias("hash"), i.alias("word")))

    found = _with(F.split(bare, f"[{blanks}]+"), kept)
    return F.when(bare == "", F.array().cast("array<struct<hash: long, word: int>>")).otherwise(found)


def likeness(one: Column, other: Column) -> Column:
    """The share of the hashes of two fingerprints that both have, from 0 to 1; 1 for two empty ones."""
    common = F.size(F.array_intersect(one["hash"], other["hash"]))
    every = F.size(F.array_union(one["hash"], other["hash"]))
    return F.when(every == 0, 1.0).otherwise(common / F.greatest(every, F.lit(1)))


def document_fingerprints(docs: DataFrame, gram: int = 5, window: int = 8) -> DataFrame:
    """Fingerprint every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns a row
    per input row, repeated ones and those without a doc_id included: ``doc_id`` and
    ``fingerprint``, see ``fingerprint``. Case and the kind of white space don't count. A text of
    fewer words than ``gram`` has one hash, an empty, blank or null one none.
    """
    return docs.select("doc_id", fingerprint(F.col("text"), gram, window).alias("fingerprint"))
