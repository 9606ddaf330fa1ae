"""Near-duplicate documents by SimHash, found through one-bit-deleted segments.

A 64-bit fingerprint is cut into two segments.  Two fingerprints that differ
in at most three bits differ in at most one bit of one segment, so that
segment is equal in both once the right bit is blanked.  Every distinct
fingerprint is listed under each of its 2 x 32 blanked segments; equal keys
meet in one task, which checks the bit distance of the full fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrisk.llm.common import components, cut, whole_keys
from fleetrisk.session import ship_package

SEED = 42
MAX_BITS = 3
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles, repeats included; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = [words[i:] for i in range(shingle)] if len(words) >= shingle else [[w] for w in words]
    n = max(1, len(words) - shingle + 1)
    shingles = map(b" ".join, zip(*runs))
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        h = np.fromiter(map(xxhash.xxh64_intdigest, islice(shingles, BLOCK), repeat(SEED)), np.uint64)
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int = 3) -> DataFrame:
    """``(doc_id, fp)`` for every document; null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = np.array([fingerprint(t.as_py(), shingle) for t in b.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, fp long")


def _links(node: np.ndarray, fp: np.ndarray, max_bits: int) -> tuple[list, list]:
    """A spanning forest of the links within one key's fingerprints."""
    a, b, todo = [], [], np.ones(len(fp), bool)
    for seed in range(len(fp)):
        front = [seed] if todo[seed] else []
        todo[seed] = False
        while front:
            at = front.pop()
            rest = np.flatnonzero(todo)
            near = rest[np.bitwise_count(fp[rest] ^ fp[at]) <= max_bits]
            todo[near] = False
            front.extend(near.tolist())
            a.extend([node[at]] * len(near))
            b.extend(node[near].tolist())
    return a, b


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(a, b)`` edges that connect all ``prints(node, fp)`` within ``max_bits``.

    ``fp`` must be distinct and ``max_bits`` at most 3.  Within a key the
    links are returned as a spanning forest, never as all pairs.
    """
    bit = F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit")
    half = F.when(F.col("bit") < 32, F.expr("shiftrightunsigned(fp, 32)")).otherwise(F.expr("fp & 4294967295L"))
    keep = F.expr("~shiftleft(1L, bit % 32)")
    keys = prints.select("node", "fp", bit).select(
        half.bitwiseAND(keep).bitwiseXOR(F.expr("shiftleft(cast(bit as long), 32)")).alias("key"), "node", "fp"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches):
            key, node, fp = (c.to_numpy() for c in table.columns)
            fp = fp.view(np.uint64)
            starts = np.flatnonzero(np.diff(key, prepend=key[0] - 1))
            ends = np.append(starts[1:], len(key))
            a: list = []
            b: list = []
            for s, e in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
                x, y = _links(node[s:e], fp[s:e], max_bits)
                a += x
                b += y
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return keys.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = MAX_BITS
) -> DataFrame:
    """Each document's fingerprint and near-duplicate class.

    Returns ``(doc_id, fingerprint, component_id)``: 16 hex digits, and the
    smallest id reachable over fingerprints that differ in at most
    ``max_bits`` bits.  Texts without words (null and empty ones too) have
    fingerprint zero and are linked like any other.  Repeated rows are
    returned as often as they come; an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    rows = cut(fingerprints(docs, id_col, text_col, shingle))
    prints = rows.groupBy("fp").agg(F.min("doc_id").alias("node"))
    groups = components(near_links(prints, max_bits))
    classes = prints.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return rows.join(classes, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
