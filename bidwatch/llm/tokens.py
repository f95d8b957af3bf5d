"""Exact token counts at the prefixes of a text.

A byte-level tokenizer first splits a text into pieces and then encodes each on
its own. So the count at the end of a piece is the count before it plus the
piece's own, and one pass over a text answers how long it is, where a budget
ends and how many tokens any part has, without encoding it again.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

#: How byte-level BPE splits a text; white space as Unicode defines it.
_SPACE = r"\t-\r \x85\xA0  -     　"
PIECE = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
#: Pieces whose counts a task remembers; beyond that it starts anew.
REMEMBERED = 1_000_000


class PrefixCounter:
    """Token counts of texts by a ``tokenizers`` file with byte-level BPE."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, int] = {}
        special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")

    def pieces(self, text: str) -> list[str]:
        """The parts that are encoded on their own; a special token is one."""
        if not self.special.search(text):
            return PIECE.findall(text)
        found, at = [], 0
        for match in self.special.finditer(text):
            found += [*PIECE.findall(text[at : match.start()]), match[0]]
            at = match.end()
        return found + PIECE.findall(text[at:])

    def prefixes(self, texts: Sequence[str]) -> Iterator[tuple[list[str], list[int]]]:
        """Per text its pieces, and the tokens up to the end of each."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        split = [self.pieces(text) for text in texts]
        new = list(set().union(*split) - self.known.keys())
        encoded = self.tokenizer.encode_batch(new, add_special_tokens=False)
        self.known.update(zip(new, map(len, encoded), strict=True))
        for pieces in split:
            yield pieces, list(accumulate(map(self.known.__getitem__, pieces)))

    def at_ends(self, pieces: Sequence[str], totals: Sequence[int]) -> list[int]:
        """The tokens of the text cut after each piece. A cut between white space
        and a word leaves the white space whole, where the full text splits it."""
        exact = list(totals)
        for i in range(1, len(pieces)):
            if _splits_space(pieces, i):
                run = self.tokenizer.encode(pieces[i - 1] + pieces[i], add_special_tokens=False)
                exact[i] += len(run) - self.known[pieces[i - 1]] - self.known[pieces[i]]
        return exact


@lru_cache(maxsize=1)
def _counter(path: str) -> PrefixCounter:
    """One per Python worker, which keeps the pieces it has seen."""
    return PrefixCounter(path)


def _splits_space(pieces: Sequence[str], i: int) -> bool:
    return pieces[i].isspace() and pieces[i - 1].isspace()


def fitting(pieces: Sequence[str], totals: Sequence[int], budget: int) -> int:
    """Characters of the longest run of leading pieces within ``budget`` tokens,
    which doesn't end between white space and white space."""
    n = bisect_right(totals, budget)
    if n > 1 and _splits_space(pieces, n - 1):
        n -= 1
    return sum(map(len, pieces[:n]))


def token_counts(docs: DataFrame, tokenizer: str, budget: int = 1024, prefixes: bool = False) -> DataFrame:
    """Count the tokens of each document and tell where a budget ends.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer`` is the path of a ``tokenizers`` file that all executors have.
    Returns a row per input row: ``doc_id``, ``n_bytes``, ``n_tokens``,
    ``fitting_chars`` (characters of the longest prefix of whole pieces within
    ``budget`` tokens) and, with ``prefixes``, the arrays ``ends`` (characters) and
    ``tokens`` for every such prefix. Strings of special tokens count as these;
    none is added. Null and empty texts have 0 tokens.
    """
    fields = [("n_bytes", pa.int64()), ("n_tokens", pa.int64()), ("fitting_chars", pa.int64())]
    fields += [("ends", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))] if prefixes else []

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                texts = pc.fill_null(part.column(1), "")
                rows = []
                for pieces, totals in counter.prefixes(texts.to_pylist()):
                    row = [totals[-1] if totals else 0, fitting(pieces, totals, budget)]
                    rows.append(row + ([list(accumulate(map(len, pieces))), counter.at_ends(pieces, totals)] if prefixes else []))
                sizes = pc.cast(pc.binary_length(texts), pa.int64())
                own = [pa.array(c, t) for c, (_, t) in zip(zip(*rows, strict=True), fields[1:], strict=True)]
                yield pa.record_batch([part.column(0), sizes, *own], ["doc_id", *(name for name, _ in fields)])

    arrays = ", ends array<int>, tokens array<int>" if prefixes else ""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n_bytes long, n_tokens long, fitting_chars long{arrays}"
    )
