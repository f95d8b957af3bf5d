"""Stretches of text that repeat themselves, found on a grammar of the words.

Re-Pair replaces the most frequent pair of neighbouring symbols by a new one until
no pair recurs. A run lies across the middle of some symbol, so each symbol is
searched there once, however often it occurs; its runs hold at all its places.
Those that go on beyond the symbol are parts of a longer run of a larger symbol.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidwatch.llm.words import IN_WORD, Block, blocks, mix, windows

RUNS = "array<struct<start: long, length: long, period: long>>"


def repair(words: list[int]) -> tuple[list[tuple[int, int, list[int]]], list[int]]:
    """Compress a sequence; return each pair that was replaced and where what is left begins.

    A pair is its first part's length, its whole length and all its places. Of
    equally frequent pairs those of older symbols come first, which keeps the
    grammar shallow.
    """
    n = len(words)
    symbol, after, before = [*words, -1], list(range(1, n + 2)), list(range(-1, n))
    length = dict.fromkeys(words, 1)
    places = defaultdict(set)
    for i in range(n - 1):
        places[words[i], words[i + 1]].add(i)
    places = {pair: found for pair, found in places.items() if len(found) > 1}
    queue = [(-len(found), pair) for pair, found in places.items()]
    heapify(queue)
    new, pairs = max(words) + 1, []
    while queue:
        count, pair = heappop(queue)
        left, right = pair
        found = {i for i in places.pop(pair, ()) if symbol[i] == left and symbol[after[i]] == right}
        if len(found) < 2:
            continue
        if len(found) < -count:
            places[pair] = found
            heappush(queue, (-len(found), pair))
            continue
        done, fresh = [], defaultdict(set)
        for i in sorted(found):
            j = after[i]
            if symbol[i] != left or symbol[j] != right:
                continue
            symbol[i], symbol[j] = new, -2
            after[i] = following = after[j]
            before[following] = i
            done.append(i)
            fresh[new, symbol[following]].add(i)
            if before[i] >= 0:
                fresh[symbol[before[i]], new].add(before[i])
        length[new] = length[left] + length[right]
        pairs.append((length[left], length[new], done))
        for near, at in fresh.items():
            if len(at) > 1 and near[1] != -1:
                places[near] = at
                heappush(queue, (-len(at), near))
        new += 1
    rest, i = [], 0
    while i < n:
        rest.append(i)
        i = after[i]
    return pairs, rest


def common_prefixes(words: list[int]) -> list[int]:
    """For each place, how many words from there equal those from the beginning (the Z-function)."""
    n = len(words)
    out = [0] * n
    left = right = 0
    for i in range(1, n):
        k = min(right - i, out[i - left]) if i < right else 0
        if i + k >= right:
            while i + k < n and words[k] == words[i + k]:
                k += 1
            left, right = i, i + k
        out[i] = k
    return out


def crossing_runs(words: list[int], middle: int, least: int, repeats: int) -> dict[tuple[int, int], int]:
    """The runs within ``words`` that have words on both sides of ``middle``, as first place and end to period.

    A run of ``repeats`` periods has a whole one on one side: there, the words around
    the middle are compared with those one period further.
    """
    n, behind = len(words), words[middle:]
    ahead = common_prefixes([*behind, -1, *words])
    back = common_prefixes([*words[:middle][::-1], -1, *words[::-1]])
    found = {}
    for period in range(1, n // repeats + 1):
        wanted = max(least, repeats * period)
        if period <= n - middle:
            begin = middle - back[middle + 1 + n - middle - period]
            end = middle + period + (ahead[period] if period < n - middle else 0)
            if begin < middle and end - begin >= wanted:
                found.setdefault((begin, end), period)
        if period <= middle:
            begin = middle - period - (back[period] if period < middle else 0)
            end = middle + ahead[n - middle + 1 + middle - period]
            if end > middle and end - begin >= wanted:
                found.setdefault((begin, end), period)
    return found


def runs_of(words: list[int], least: int, repeats: int) -> list[tuple[int, int, int]]:
    """All runs of a sequence as start, length and period, in this order."""
    pairs, rest = repair(words)
    nodes = [(left, size, places) for left, size, places in pairs if size >= least]
    rest.append(len(words))
    open_ = [(0, len(rest) - 1)]
    while open_:
        a, b = open_.pop()
        if b - a > 1 and rest[b] - rest[a] >= least:
            half = (a + b) // 2
            nodes.append((rest[half] - rest[a], rest[b] - rest[a], [rest[a]]))
            open_ += [(a, half), (half, b)]
    found = set()
    for left, size, places in nodes:
        for (begin, end), period in crossing_runs(words[places[0] : places[0] + size], left, least, repeats).items():
            found.update((period, at + begin, -at - end) for at in places)
    whole, reach = [], (0, 0)
    for period, begin, end in sorted(found):
        if (period, -end) > reach:
            whole.append((begin, -end - begin, period))
            reach = (period, -end)
    return sorted(whole, key=lambda run: (run[0], run[2]))


def _repeated(block: Block, hashes: np.ndarray, size: int) -> Iterator[tuple[int, int, int]]:
    """The stretches of each text whose ``size``-word windows all recur in it, as text, first word and end."""
    grams = windows(hashes, size)
    if not len(grams):
        return
    doc = np.repeat(np.arange(len(block)), np.diff(block.first))
    inside = np.flatnonzero(doc[: len(grams)] == doc[size - 1 :])
    key = mix(grams[inside] + doc[inside].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    places = np.sort(inside[order[np.append(same, False) | np.append(False, same)]])
    cut = np.flatnonzero((np.diff(places) > size) | (np.diff(doc[places]) > 0)) + 1
    for part in np.split(places, cut) if len(places) else ():
        yield int(doc[part[0]]), int(part[0]), int(part[-1]) + size


def _joined(block: Block, kept: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by single spaces."""
    data, gone = block.data.copy(), np.zeros(len(block.data) + 1, dtype=np.int8)
    gone[block.start[~kept]], gone[block.end[~kept]] = 1, -1
    keep = IN_WORD[data] & (np.cumsum(gone[:-1], dtype=np.int8) == 0)
    word = np.flatnonzero(kept)
    doc = np.searchsorted(block.first, word, "right")
    gap = block.end[word[:-1][doc[1:] == doc[:-1]]]
    data[gap], keep[gap] = ord(" "), True
    offsets = np.append(0, np.cumsum(keep))[block.offsets].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(block), pa.py_buffer(offsets), pa.py_buffer(data[keep])).cast(pa.string())


def _collapsed(least: int, repeats: int):
    # A run agrees with itself one period further over at least this many words.
    size = -(-least * (repeats - 1) // repeats)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                hashes = block.hashes(lower=False)
                runs, kept = [[] for _ in range(len(block))], np.ones(len(hashes), dtype=bool)
                for doc, begin, end in _repeated(block, hashes, size):
                    _, first, number = np.unique(hashes[begin:end], return_index=True, return_inverse=True)
                    words = first[number].tolist()
                    for start, length, period in runs_of(words, least, repeats):
                        runs[doc].append({"start": begin - int(block.first[doc]) + start, "length": length, "period": period})
                        kept[begin + start + period : begin + start + length] = False
                ids = batch.column(0).slice(block.row, len(block))
                kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
                yield pa.record_batch([ids, pa.array(runs, kind), _joined(block, kept)], ["doc_id", "runs", "collapsed"])

    return collapse


def periodic_runs(docs: DataFrame, words: int = 24, repeats: int = 3) -> DataFrame:
    """Find the stretches of a text that repeat a few words over and over, and the text with each said once.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    Returns a row per input row, repeated ones and those without a doc_id included:
    ``doc_id``; ``runs``, an array of ``start`` (number of the first word, from 0),
    ``length`` and ``period`` (both in words), by start and period; and
    ``collapsed``, the text's words joined by single spaces without those of a run
    beyond its first period. White space separates words, and case counts.

    A run is a longest stretch in which words one period apart are equal, the
    period being the smallest such, that has ``words`` words and ``repeats`` periods
    or more. Null texts count as empty, which have no runs.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(_collapsed(words, repeats), f"doc_id long, runs {RUNS}, collapsed string")
