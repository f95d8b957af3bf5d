"""Quality rules for documents: counts, and a labelling of their lines.

A linear-chain conditional random field marks each line of a text as content
or boilerplate, from what the line looks like and from its neighbours. The
share of words in content lines decides whether a document is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidwatch.llm.words import Block, blocks, mix, shingles, span_hashes

SYMBOLS = b"#*$%&|<>"
#: Byte classes whose shares describe a line.
CLASSES = [SYMBOLS, bytes(range(65, 91)), bytes(range(48, 58)), b"!", b".,;:?", b"|"]
_IS = np.array([[b in group for b in range(256)] for group in CLASSES], dtype=np.uint8)
_STARTS_CHARACTER = np.array([b & 0xC0 != 0x80 for b in range(256)])
FEATURES = 6 + len(CLASSES)
#: Lines of one training chain; longer texts make several.
CHAIN = 64


@dataclass
class Lines:
    """Lines that hold a word: their text, words, hash and features."""

    doc: np.ndarray
    words: np.ndarray
    hashes: np.ndarray
    features: np.ndarray


def _before(flags: np.ndarray) -> np.ndarray:
    """How many flags are set before each place, and in all."""
    return np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])


def lines_of(block: Block, hashes: np.ndarray) -> Lines:
    """The lines of a block, split at line feeds. ``hashes`` are of its words."""
    breaks = np.flatnonzero(block.data == 10)
    start = np.union1d(block.offsets[:-1], breaks + 1)
    start = start[start < len(block.data)]
    end = np.minimum(np.append(start[1:], len(block.data)), np.append(breaks, len(block.data))[np.searchsorted(breaks, start)])
    first, last = np.searchsorted(block.start, start), np.searchsorted(block.start, end)
    start, end, first, last = (a[last > first] for a in (start, end, first, last))
    words, size = last - first, np.maximum(end - start, 1)
    shares = [(total[end] - total[start]) / size for total in (_before(row[block.data]) for row in _IS)]
    same = _before(np.append(False, hashes[1:] == hashes[:-1])) if len(hashes) else np.zeros(1, dtype=np.int64)
    ends_well = np.isin(block.data[block.end[last - 1] - 1], list(b".?:;"))
    features = [
        np.ones(len(start)), np.log1p(words) / 3, size / words / 10, (same[last] - same[first]) / words, ends_well, words < 4, *shares,
    ]
    doc = np.searchsorted(block.offsets, start, "right") - 1
    return Lines(doc, words, span_hashes(block.data, start, end), np.column_stack(features).astype(np.float64))


def _repeats(keys: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, how often its document has it, and whether this is the first place."""
    _, first, place, count = np.unique(
        mix(keys ^ mix(doc.astype(np.uint64) + np.uint64(1))), return_index=True, return_inverse=True, return_counts=True
    )
    return count[place], first[place] == np.arange(len(keys))


def _counts(block: Block, hashes: np.ndarray, lines: Lines) -> dict[str, np.ndarray]:
    inside = _before(_STARTS_CHARACTER[block.data] & ~np.isin(block.data, [32, *range(9, 14)]))
    symbols = _before(_IS[0][block.data])
    _, new = _repeats(lines.hashes, lines.doc)
    windows, begin = shingles(hashes, block.first, 3)
    of = np.repeat(np.arange(len(block)), np.diff(begin))
    often, _ = _repeats(windows, of)
    place = np.arange(len(windows)) - begin[of] + block.first[of]
    found = place[often > 1]
    repeated = np.zeros(len(hashes), dtype=bool)
    for shift in range(3):
        repeated[found + shift] = True
    repeated = _before(repeated)
    at = block.offsets
    return {
        "n_words": np.diff(block.first),
        "word_chars": inside[at[1:]] - inside[at[:-1]],
        "n_symbols": symbols[at[1:]] - symbols[at[:-1]],
        "n_dup_lines": np.bincount(lines.doc[~new], minlength=len(block)),
        "n_repeat_words": repeated[block.first[1:]] - repeated[block.first[:-1]],
    }


def decode(scores: np.ndarray, stay: float) -> np.ndarray:
    """The best labelling of a chain by Viterbi's algorithm.

    ``scores`` tells how much better content fits each line than boilerplate,
    ``stay`` how much better it is that neighbours are alike.
    """
    lead, kept = 0.0, []
    for score in scores.tolist():
        # lead: how much better the best labelling so far is that ends in content. Per label, whether its best forerunner is content.
        kept.append((lead > stay, lead > -stay))
        lead = max(-stay, min(stay, lead)) + score
    out = np.zeros(len(scores), dtype=bool)
    content = lead > 0
    for i in range(len(scores) - 1, -1, -1):
        out[i] = content
        content = kept[i][content]
    return out


def _pass_on(lead: np.ndarray, stay: float) -> np.ndarray:
    """What a line's lead of content, all labellings summed, means for its neighbour."""
    return np.logaddexp(lead + stay, 0) - np.logaddexp(lead, stay)


def fit_field(chains: list[tuple[np.ndarray, bool]], rounds: int = 150, ridge: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights of the features and of alike neighbours, by maximum likelihood.

    Each chain has its lines' features and one label for all of them, that of its
    document: lines of good documents are taken for content. The marginals come
    from forward and backward passes over all chains at once.
    """
    parts = [(x[i : i + CHAIN], good) for x, good in chains for i in range(0, len(x), CHAIN)]
    if not parts:
        return np.eye(1, FEATURES)[0], 0.0
    length = np.array([len(x) for x, _ in parts])
    longest, n = length.max(), len(parts)
    x = np.zeros((longest, n, FEATURES))
    for k, (features, _) in enumerate(parts):
        x[: len(features), k] = features
    real = np.arange(longest)[:, None] < length
    good = np.array([g for _, g in parts], dtype=np.float64)
    # Both labels weigh the same, however rare one is.
    share = min(max(good.mean(), 1e-3), 1 - 1e-3)
    weight = np.where(good > 0, 0.5 / share, 0.5 / (1 - share)) * real / real.sum()
    link = weight[1:]
    theta, first, second = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    for step in range(1, rounds + 1):
        score, stay = x @ theta[:-1], theta[-1]
        ahead, back = np.zeros((longest, n)), np.zeros((longest, n))
        for t in range(1, longest):
            ahead[t] = _pass_on(ahead[t - 1] + score[t - 1], stay)
        for t in range(longest - 2, -1, -1):
            back[t] = np.where(real[t + 1], _pass_on(back[t + 1] + score[t + 1], stay), 0)
        likely = 1 / (1 + np.exp(-np.clip(score + ahead + back, -500, 500)))
        left, right = (score + ahead)[:-1], (score + back)[1:]
        alike = np.logaddexp(left + right, 0) + stay
        together = np.exp(alike - np.logaddexp(alike, np.logaddexp(left, right)))
        slope = np.append(np.einsum("tn,tnf->f", weight * (good - likely), x), (link * (1 - together)).sum()) - ridge * theta
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta += 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    return theta[:-1], max(0.0, float(theta[-1]))


def train_field(docs: DataFrame, labels: DataFrame, sample: int = 3000) -> tuple[np.ndarray, float]:
    """Fit the field on at most ``sample`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good. Without labelled
    documents every line counts as content.
    """
    chosen = labels.where("quality is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                lines = lines_of(block, block.hashes(lower=False))
                rows = [lines.features[lines.doc == d].astype(np.float32).tobytes() for d in range(len(block))]
                yield pa.record_batch([pa.array(rows, pa.binary()), batch.column(1)[block.row : block.row + len(block)]], ["lines", "good"])

    joined = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", (F.col("quality") > 0).alias("good"))
    rows = joined.mapInArrow(features, "lines binary, good boolean").collect()
    return fit_field([(np.frombuffer(r.lines, dtype=np.float32).reshape(-1, FEATURES).astype(float), r.good) for r in rows])


OUTPUT = [
    ("n_words", "long"), ("word_chars", "long"), ("n_symbols", "long"), ("n_dup_lines", "long"), ("n_repeat_words", "long"),
    ("base_failed", "boolean"), ("content_share", "double"), ("kept", "boolean"),
]


def _verdicts(texts: pa.Array, field: tuple[np.ndarray, float], least: float) -> pa.RecordBatch:
    """The columns of ``OUTPUT`` for each text."""
    weights, stay = field
    parts = []
    for block in blocks(texts):
        hashes = block.hashes(lower=False)
        lines = lines_of(block, hashes)
        found = _counts(block, hashes, lines)
        content = np.zeros(len(lines.doc), dtype=bool)
        cuts = np.searchsorted(lines.doc, np.arange(len(block) + 1))
        scores = lines.features @ weights
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            content[a:b] = decode(scores[a:b], stay)
        words = found["n_words"]
        inside = np.bincount(lines.doc, weights=lines.words * content, minlength=len(block))
        found["base_failed"] = (words < 50) | (100 * found["n_repeat_words"] > 50 * words)
        found["content_share"] = inside / np.maximum(words, 1)
        found["kept"] = ~found["base_failed"] & (found["content_share"] >= least)
        parts.append([found[name] for name, _ in OUTPUT])
    kinds = {"long": np.int64, "boolean": bool, "double": float}
    columns = zip(*parts, strict=True) if parts else [[np.zeros(0, dtype=kinds[of])] for _, of in OUTPUT]
    return pa.record_batch([pa.array(np.concatenate(c)) for c in columns], [name for name, _ in OUTPUT])


def quality_verdicts(docs: DataFrame, field: tuple[np.ndarray, float], least: float = 0.5) -> DataFrame:
    """Judge each document by its counts and by the share of its content.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``field``
    comes from ``train_field``. Returns a row per input row: ``doc_id``;
    ``n_words``; ``word_chars``, characters in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in three-word windows that the text has twice or
    more; ``base_failed``: under 50 words, or over half of them repeated;
    ``content_share``, the share of words in content lines; ``kept``: not failed,
    and a content share of ``least`` or more. Null and empty texts have no words
    and fail.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _verdicts(batch.column(1), field, least)
            yield pa.record_batch([batch.column(0), *found.columns], ["doc_id", *found.schema.names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = ", ".join([f"doc_id {kind}", *(f"{name} {of}" for name, of in OUTPUT)])
    return docs.select("doc_id", "text").mapInArrow(judge, schema)


def good_documents(docs: DataFrame, field: tuple[np.ndarray, float], least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that ``quality_verdicts`` keeps, with all their columns."""
    at, names = docs.columns.index("text"), [name for name, _ in OUTPUT]

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(_verdicts(batch.column(at), field, least).column(names.index("kept")))

    return docs.mapInArrow(keep, docs.schema)
