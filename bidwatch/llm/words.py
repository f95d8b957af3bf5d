"""Words and word windows of a whole Arrow text column, as numpy arrays.

Python tasks that look at every word of a corpus work on the UTF-8 bytes of a
record batch at once. A batch is cut into blocks of about a megabyte (a longer
text is a block of its own), so that memory follows the longest text and not
the batch. Hashes are 64 bits wide and the same on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
#: Bytes that separate words: space and the ASCII controls tab to carriage return.
BLANKS = bytes([0x20, *range(0x09, 0x0E)])


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers: nearby inputs get unrelated outputs."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * _GOLDEN)
_LOWER_CODE = _BYTE_CODE.copy()
_LOWER_CODE[ord("A") : ord("Z") + 1] = _BYTE_CODE[ord("a") : ord("z") + 1]
IN_WORD = np.ones(256, dtype=bool)
IN_WORD[list(BLANKS)] = False
#: For words of ASCII letters, digits and everything beyond ASCII, without punctuation.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_powers = np.ones(1, dtype=np.uint64)


def _byte_powers(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 2 * len(_powers)), 0x100000001B3, dtype=np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers[:n]


@dataclass
class Block:
    """Consecutive texts of a batch. Word ``i`` is ``data[start[i]:end[i]]``;
    the words of text ``d`` are ``first[d]`` to ``first[d + 1]``."""

    row: int
    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def hashes(self, lower: bool = True) -> np.ndarray:
        """A hash of each word; with ``lower``, A-Z count as a-z."""
        return span_hashes(self.data, self.start, self.end, lower)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """A hash of the bytes of each span; no span may be empty."""
    length = end - start
    if not len(length):
        return np.zeros(0, dtype=np.uint64)
    begin = np.cumsum(length) - length
    inside = np.arange(begin[-1] + length[-1]) - np.repeat(begin - start, length)
    place = inside - np.repeat(start, length)
    codes = (_LOWER_CODE if lower else _BYTE_CODE)[data[inside]]
    codes *= _byte_powers(int(length.max()))[place]
    return mix(np.add.reduceat(codes, begin))


def text_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8), offsets


def blocks(
    column: pa.Array | pa.ChunkedArray, in_word: np.ndarray = IN_WORD, limit: int = BLOCK_BYTES
) -> Iterator[Block]:
    """Cut a text column into blocks of about ``limit`` bytes of whole texts.

    ``in_word`` tells for each byte whether it belongs to a word.
    """
    data, offsets = text_buffers(column)
    row, n = 0, len(offsets) - 1
    while row < n:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        own = offsets[row : stop + 1] - offsets[row]
        yield _block(row, data[offsets[row] : offsets[stop]], own, in_word)
        row = stop


def _block(row: int, data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> Block:
    inside = in_word[data]
    before, after = np.zeros(len(data), dtype=bool), np.zeros(len(data), dtype=bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    before[cuts] = False
    after[cuts - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    return Block(row, data, offsets, start, end, np.searchsorted(start, offsets, "left"))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive entries, at the place of the first."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.full(n, size, dtype=np.uint64)
    for shift in range(size):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += hashes[shift : shift + n]
    return mix(out)


def shingles(hashes: np.ndarray, first: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's word windows, and where each text's windows begin.

    A text of fewer words than ``size`` has one window, of all its words; a
    text without words has none. Windows keep their order and their repeats.
    """
    count = np.diff(first)
    number = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    begin = np.concatenate([[0], np.cumsum(number)])
    out = np.zeros(begin[-1], dtype=np.uint64)
    long = count >= size
    if long.any():
        every = windows(hashes, size)
        place = np.repeat(first[:-1][long] - (np.cumsum(number[long]) - number[long]), number[long])
        target = np.repeat(begin[:-1][long] - (np.cumsum(number[long]) - number[long]), number[long])
        steps = np.arange(len(place))
        out[steps + target] = every[steps + place]
    for words in range(1, size):
        short = np.flatnonzero(count == words)
        if len(short):
            joined = np.full(len(short), words, dtype=np.uint64)
            for shift in range(words):
                joined *= np.uint64(0xD6E8FEB86659FD93)
                joined += hashes[first[short] + shift]
            out[begin[short]] = mix(joined)
    return out, begin
