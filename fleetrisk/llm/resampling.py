"""Choosing documents that look like a target collection.

Features are runs of one to three words, hashed to a fixed number of buckets.
How much more often a bucket occurs in the target than in the corpus is its
gain, a document's weight is the sum of the gains of its features, and
documents are drawn without replacement by weight plus Gumbel noise.

Much of a large corpus is made of lines that occur again and again.  No word
reaches across a line break, so a text's features are those of its lines and
the runs that reach over a break.  The features of each distinct line are
taken once and kept: multiplied by the line's occurrences they give the
corpus counts, summed by their gains they give what the line adds to every
document that holds it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrisk.llm import checksums
from fleetrisk.llm.common import blocks, numbered, written
from fleetrisk.session import ship_package

BUCKETS = 10_000
WORDS = 3
#: Digits, letters, and all bytes of characters beyond ASCII are part of words; A-Z are lower-cased.
KEPT = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def _first_words(unit: np.ndarray, extra: int, text: np.ndarray | None = None) -> np.ndarray:
    """Where runs of ``extra + 1`` words start that stay in one unit; with
    ``text``, those that stay in one text and reach over more than one unit."""
    first, last = unit[: len(unit) - extra], unit[extra:]
    return np.flatnonzero(first == last if text is None else (first != last) & (text[: len(first)] == text[extra:]))


def _features(lists: list[list[bytes]], buckets: int, texts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the runs of words in each list, and the list of each run's
    first word.  With ``texts``, the text of each list, the runs that reach
    over more than one list of a text instead."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    at, distinct = numbered(chain.from_iterable(lists), int(sizes.sum()))
    crc, length = (x[at] for x in checksums.of_distinct(distinct))
    unit = np.repeat(np.arange(len(lists)), sizes)
    spaced = checksums.joined(np.full(len(crc), 0xE96CCF45, np.uint32), crc, length)  # of " " + word
    found, owner = [], []
    for extra in range(WORDS):
        start = _first_words(unit, extra, None if texts is None else texts[unit])
        total = crc[start]
        for i in range(1, extra + 1):
            total = checksums.joined(total, spaced[start + i], length[start + i] + 1)
        found.append(total % np.uint32(buckets))
        owner.append(unit[start])
    found, owner = np.concatenate(found), np.concatenate(owner)
    by = np.argsort(owner, kind="stable")
    return found[by], owner[by]


def _packed(found: np.ndarray, owner: np.ndarray, count: int, width: str) -> pa.Array:
    ends = np.searchsorted(owner, np.arange(1, count))
    return pa.array([x.tobytes() for x in np.split(found.astype(width), ends)][:count], pa.binary())


def _key(line: bytes) -> bytes:
    return xxhash.xxh3_128_digest(line)


def _width(buckets: int) -> str:
    return "<u2" if buckets <= 1 << 16 else "<u4"


def line_features(docs: DataFrame, buckets: int) -> DataFrame:
    """``(line, copies, features)`` of each distinct line of ``docs(text)`` that
    holds a word: its key, its occurrences and the buckets of its features."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches, 0):
            lines = [bytes(x.as_buffer()) for x in b.column(0)]
            found, owner = _features([x.translate(KEPT).split() for x in lines], buckets)
            cols = [pa.array(map(_key, lines), pa.binary()), b.column(1), _packed(found, owner, len(lines), _width(buckets))]
            table = pa.RecordBatch.from_arrays(cols, ["line", "copies", "features"])
            yield table.filter(pc.greater(pc.binary_length(table.column(2)), 0))

    lines = docs.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").agg(F.count("*").alias("copies"))
    return lines.mapInArrow(run, "line binary, copies long, features binary")


def outlines(docs: DataFrame, buckets: int) -> DataFrame:
    """``(row, doc_id, words, lines, across)`` of each row of ``docs(row, doc_id, text)``:
    its number of words, the keys of its lines that hold words, and the buckets
    of the features that reach over a line break."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches, 2):
            lists, texts, keys, words = [], [], [], []
            for i, text in enumerate(b.column(2)):
                lines = [(x, w) for x in bytes(text.as_buffer() or b"").split(b"\n") if (w := x.translate(KEPT).split())]
                keys.append([_key(x) for x, _ in lines])
                words.append(sum(len(w) for _, w in lines))
                lists += [w for _, w in lines]
                texts += [i] * len(lines)
            texts = np.array(texts, np.int64)
            found, owner = _features(lists, buckets, texts)
            cols = [b.column(0), b.column(1), pa.array(words, pa.int64()), pa.array(keys, pa.list_(pa.binary()))]
            across = _packed(found, texts[owner], b.num_rows, _width(buckets))
            yield pa.RecordBatch.from_arrays([*cols, across], ["row", "doc_id", "words", "lines", "across"])

    return docs.mapInArrow(run, "row long, doc_id string, words long, lines array<binary>, across binary")


def _totals(features: DataFrame, buckets: int) -> np.ndarray:
    """Occurrences of every bucket in ``features(copies, features)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for b in batches:
            sizes = pc.binary_length(b.column(1)).to_numpy() // np.dtype(_width(buckets)).itemsize
            found = np.frombuffer(b"".join(b.column(1).to_pylist()), _width(buckets))
            total += np.bincount(found, np.repeat(b.column(0).to_numpy(), sizes), buckets).astype(np.int64)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for bucket, n in features.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def _parts(docs: DataFrame, id_col: str, text_col: str, buckets: int) -> tuple[DataFrame, DataFrame, np.ndarray]:
    """Outlines, distinct lines and bucket counts of a collection."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("string").alias("doc_id"), F.col(text_col).alias("text"))
    whole, lines = written(outlines(rows, buckets)), written(line_features(rows, buckets), compression="zstd")
    across = whole.select(F.lit(1).cast("long").alias("copies"), F.col("across").alias("features"))
    return whole, lines, _totals(lines.select("copies", "features").unionAll(across), buckets)


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much likelier each bucket is in the target, rounded down."""
    n, s, t = len(corpus), int(corpus.sum()), int(target.sum())
    ratio = lambda a, b: float((b + 1) * (s + n)) / float((a + 1) * (t + n))
    return np.array([math.floor(1000 * math.log(ratio(a, b))) for a, b in zip(corpus.tolist(), target.tolist())])


def _drawn(able: DataFrame, share: int) -> DataFrame:
    """``(row, rank)`` of the ``share`` per cent of ``able(row, id, score)`` with the highest scores.

    The rows are sorted across the cluster; a row's rank is its place in its
    partition plus the rows of the partitions before."""
    order = [F.desc("score"), "id", "row"]
    placed = able.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = written(placed.select("row", F.monotonically_increasing_id().alias("place")))
    part, before, sizes = F.shiftright("place", 33), 0, {}
    for p, n in sorted(placed.groupBy(part.alias("p")).count().collect()):
        sizes[p], before = before, before + n
    offsets = able.sparkSession.createDataFrame(list(sizes.items()), "part long, before long")
    ranked = placed.join(F.broadcast(offsets), part == F.col("part"))
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return ranked.select("row", rank.alias("rank")).filter(F.col("rank") <= before * share // 100)


def resample(
    docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
    share: int = 5, min_words: int = 20, seed: int = 42, buckets: int = BUCKETS,
) -> DataFrame:
    """Draw ``share`` per cent of the documents with at least ``min_words`` words,
    preferring those that resemble ``target``.

    Returns ``(id_col, n_words, n_features, weight, score, rank)``: ``score``
    is the weight plus noise that depends on the seed and the id alone, and
    ``rank`` counts the drawn documents from the highest score on (null for the
    others); ties go to the smaller id.  Null and empty texts have no features and
    weight 0.  Repeated rows each take part; a row without id has no score and is
    never drawn.  An empty table gives an empty result, an empty target a
    uniform one.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    whole, lines, corpus = _parts(docs, id_col, text_col, buckets)
    *_, wanted = _parts(target.withColumn("__none", F.lit(None)), "__none", target_text_col, buckets)
    gain, width = gains(corpus, wanted), _width(buckets)

    @F.pandas_udf("long")
    def weight(features: pd.Series) -> pd.Series:
        return features.map(lambda x: int(gain[np.frombuffer(x, width)].sum()))

    held = whole.select("row", "doc_id", "words", weight("across").alias("across"), F.explode_outer("lines").alias("line"))
    known = lines.select("line", weight("features").alias("weight"))
    hashed = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), "doc_id"), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.ln(-F.ln((hashed + 0.5) / 4294967296.0)))
    n = F.col("words")
    scored = written(
        held.join(known, "line", "left").groupBy("row")
        .agg(F.first("doc_id").alias("doc_id"), F.first("words").alias("words"), (F.first("across") + F.coalesce(F.sum("weight"), F.lit(0))).alias("weight"))
        .select(
            "row", F.col("doc_id").cast(docs.schema[id_col].dataType).alias(id_col), n.alias("n_words"),
            (n + F.greatest(n - 1, F.lit(0)) + F.greatest(n - 2, F.lit(0))).alias("n_features"), "weight", (F.col("weight") + noise).alias("score"),
        )
    )
    able = scored.filter((F.col("n_words") >= min_words) & F.col("score").isNotNull()).select("row", F.col(id_col).alias("id"), "score")
    return scored.join(_drawn(able, share), "row", "left").drop("row")
