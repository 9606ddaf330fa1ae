"""Language-model scores of documents from n-gram counts (stupid backoff).

Documents are dealt into blocks.  Each block explodes its texts into n-grams of
all orders and sends every distinct one, with its count in the block, to the
part of the count table that its hash names.  The parts add the counts up, and
the totals join the n-grams of their block again, where they are summed per
document.  An n-gram thus travels once per block, however many documents hold
it, so common ones burden no task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from fleetrisk.session import ship_package

ORDER = 3
BACKOFF = 0.4
#: Text bytes in a block.  On executors with more memory, larger blocks send fewer and longer messages.
BLOCK_BYTES = 1 << 24
_FACTOR = np.uint64(0x9E3779B97F4A7C15)  # any odd number; keeps the order of words apart
_CODEC = "zstd"


class _Hashes(dict):
    """64-bit hashes of words, computed once for each distinct word."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxh3_64_intdigest(word)
        return found


def _ngrams(text: str | None, order: int, hashes: _Hashes) -> list[np.ndarray]:
    """Hashes of a text's n-grams in text order, one array for each length from 1 to ``order``."""
    words = (text or "").lower().encode().split()
    runs = [np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))]
    for k in range(1, order):
        runs.append(runs[-1][:-1] * _FACTOR + runs[0][k:])
    return runs


def _distinct(texts: list[list[np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """A block's distinct n-grams in order of their hashes, and their counts.

    The first is the empty n-gram: it precedes every word, so it counts them all.
    """
    grams, counts = np.unique(np.concatenate([run for runs in texts for run in runs]), return_counts=True)
    return np.append(np.uint64(0), grams), np.append(sum(len(runs[0]) for runs in texts), counts).astype(np.uint64)


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed 64-bit numbers, all first bytes before all second ones: small numbers take little room."""
    return pa.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), _CODEC, asbytes=True)


def _unpack(packed: bytes, n: int) -> np.ndarray:
    plain = pa.decompress(packed, 8 * n, _CODEC, asbytes=True)
    return np.ascontiguousarray(np.frombuffer(plain, np.uint8).reshape(8, n).T).view(np.uint64).ravel()


def _ask(table: pa.Table, order: int, bits: int) -> pa.Table:
    """One message from a block to each part of the count table that holds n-grams of it."""
    hashes = _Hashes()
    grams, counts = _distinct([_ngrams(t.as_py(), order, hashes) for t in table["text"]])
    part = (grams >> np.uint64(63 - bits)).astype(np.int64) >> 1  # in two steps, as there may be a single part
    starts = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
    block = table["block"][0].as_py()
    rows = [
        (int(part[a]), block, int(b - a), _pack(np.diff(grams[a:b], prepend=np.uint64(0))), _pack(counts[a:b]))
        for a, b in zip(starts, starts[1:])
    ]
    return pa.Table.from_arrays([pa.array(c) for c in zip(*rows)], ["part", "block", "n", "grams", "counts"])


def _total(table: pa.Table) -> pa.Table:
    """The counts of all blocks added up, as one answer to each message."""
    sizes = table["n"].to_numpy()
    grams = np.concatenate([np.cumsum(_unpack(g.as_py(), n), dtype=np.uint64) for g, n in zip(table["grams"], sizes)])
    _, place = np.unique(grams, return_inverse=True)
    del grams
    counts = np.concatenate([_unpack(c.as_py(), n) for c, n in zip(table["counts"], sizes)])
    totals = np.zeros(place.max() + 1, np.uint64)
    np.add.at(totals, place, counts)
    answers = np.split(totals[place], np.cumsum(sizes)[:-1])
    return pa.table({"block": table["block"], "part": table["part"], "n": table["n"], "totals": [_pack(a) for a in answers]})


def _log_scores(runs: list[np.ndarray], grams: np.ndarray, totals: np.ndarray, min_count: int) -> np.ndarray:
    """The log score of each word of one text, by the counts of all other texts."""
    own, place, times = np.unique(np.concatenate(runs), return_inverse=True, return_counts=True)
    others = (totals[1 + np.searchsorted(grams[1:], own)].astype(np.int64) - times)[place]
    counts = np.split(others, np.cumsum([len(run) for run in runs])[:-1])
    logs = np.log(np.maximum(counts[0], 1) / max(int(totals[0]) - len(runs[0]), 1))
    for k in range(1, len(runs)):
        seen = counts[k] >= min_count
        share = np.divide(counts[k], counts[k - 1][:-1], out=np.ones(len(seen)), where=seen)
        logs[k:] = np.where(seen, np.log(share), np.log(BACKOFF) + logs[k:])
    return logs


def _score(table: pa.Table, answers: pa.Table, order: int, min_count: int) -> pa.Table:
    hashes = _Hashes()
    texts = [_ngrams(t.as_py(), order, hashes) for t in table["text"]]
    grams, _ = _distinct(texts)
    answers = answers.sort_by("part")
    totals = np.concatenate([_unpack(t.as_py(), n.as_py()) for t, n in zip(answers["totals"], answers["n"])])
    sums = [float(_log_scores(runs, grams, totals, min_count).sum()) if len(runs[0]) else 0.0 for runs in texts]
    words = [len(runs[0]) for runs in texts]
    means = [s / n if n else None for s, n in zip(sums, words)]
    columns = [table["id"], pa.array(words, pa.int64()), pa.array(sums, pa.float64()), pa.array(means, pa.float64())]
    return pa.Table.from_arrays(columns, ["id", "n_words", "log_score", "mean_log_score"])


def score(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    order: int = ORDER,
    min_count: int = 1,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``(<id_col>, n_words, log_score, mean_log_score)`` of each row, under a model of all other rows.

    A word scores the count of the n-gram of ``order`` words that it ends over
    the count of the words before it.  An n-gram that the other documents hold
    fewer than ``min_count`` (at least 1) times backs off to 0.4 times the score
    after one word less, in the end to the word's share of all words; a word
    that no other document holds counts as seen once.  The first words of a text
    have fewer words before them.  Leaving out the document's own counts keeps
    noise, which nothing else resembles, from predicting itself; a document that
    occurs twice is well predicted by its copy.

    N-grams are told apart by 64-bit hashes.  Texts without words (null and
    empty ones too) score 0 and have no mean.  Rows that share an id, or have
    none, are documents of their own; an empty table gives an empty result.
    """
    if order < 1 or min_count < 1:
        raise ValueError("order and min_count must be at least 1")
    ship_package(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n_blocks = size // block_bytes + 1
    block = F.pmod(F.xxhash64(id_col, text_col), F.lit(n_blocks)).alias("block")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), block)
    bits = (n_blocks - 1).bit_length()

    def ask(rows: pa.Table) -> pa.Table:
        return _ask(rows, order, bits)

    asked = texts.groupBy("block").applyInArrow(ask, "part long, block long, n long, grams binary, counts binary")
    answers = asked.groupBy("part").applyInArrow(_total, "block long, part long, n long, totals binary")
    result = T.StructType([
        T.StructField("id", texts.schema["id"].dataType),
        T.StructField("n_words", T.LongType()),
        T.StructField("log_score", T.DoubleType()),
        T.StructField("mean_log_score", T.DoubleType()),
    ])

    def scored(rows: pa.Table, totals: pa.Table) -> pa.Table:
        return _score(rows, totals, order, min_count)

    found = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(scored, result)
    return found.withColumnRenamed("id", id_col)
