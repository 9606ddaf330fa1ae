"""Removal of word passages that occur earlier in the corpus.

A first pass over the documents counts windows of consecutive words in a
count-min sketch.  Each task counts its own rows of cells, the cells of all
tasks are merged in slices, and what is left is one bit per cell: counted
more than once or not.  To keep the sketch small a window is counted under its
anchor, the run of :data:`GRAM` words of smallest hash in it, which
neighbouring windows share.  Equal windows have equal anchors, so a cell never
counts less than the window occurs.

A second pass looks every window up.  Only those that may be repeated are
grouped, by 128-bit hashes of their words, and all but the first of a group
are repeats.  The sketch has a fixed size: a corpus that fills it has more
windows grouped, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.llm.common import blocks, numbered
from fleetrisk.session import ship_package

LENGTH = 20
GRAM = 10
#: Cells of one row of the sketch, as a power of two. The bits of all rows are broadcast: 64 MB.
CELL_BITS = 28
ROW_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
SLICE_BITS = 16
HELD = 1 << 22


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of every word of all texts (2 x words), and each text's number of words."""
    words = [bytes(t.as_buffer()).split() for t in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    at, distinct = numbered(chain.from_iterable(words), int(sizes.sum()))
    digests = b"".join(map(xxhash.xxh3_128_digest, distinct))
    return np.frombuffer(digests, np.uint64).reshape(-1, 2).T[:, at], sizes


def _runs_hashed(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive words."""
    total = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for i in range(length):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[i : i + len(total)]
    return total


def windows(words: np.ndarray, sizes: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of each window inside one text, the place of its anchor, and that anchor's hash."""
    if len(words) < length:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    grams = _runs_hashed(words, gram)
    low = grams & np.uint64(0xFFFFFFFF00000000) | np.arange(len(grams), dtype=np.uint64)
    width, span = length - gram + 1, 1
    while span * 2 <= width:
        low, span = np.minimum(low[:-span], low[span:]), span * 2
    if width > span:
        low = np.minimum(low[: len(low) - (width - span)], low[width - span :])
    text = np.repeat(np.arange(len(sizes)), sizes)
    at = np.flatnonzero(text[: len(low)] == text[length - 1 :])
    anchor = (low[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return at, anchor, grams[anchor]


def cells(anchors: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """The cell of each anchor in every row of the sketch; rows follow one another."""
    for row, factor in enumerate(ROW_FACTORS):
        yield (anchors * np.uint64(factor) >> np.uint64(64 - bits)).astype(np.int64) + (row << bits)


def _count(length: int, gram: int, bits: int):
    """Cells of a task's anchors, at most twice each, in slices of the sketch."""

    def sliced(held: list[np.ndarray]) -> pa.RecordBatch:
        found = np.sort(np.concatenate([c for part in held for c in cells(part, bits)]))
        if len(found) > 2:
            found = found[np.append([True, True], found[2:] != found[:-2])]
        part = found >> SLICE_BITS
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        low = (found & (1 << SLICE_BITS) - 1).astype("<u2")
        return pa.RecordBatch.from_arrays(
            [pa.array(part[starts].astype(np.int32)), pa.array([x.tobytes() for x in np.split(low, starts[1:])], pa.binary())], ["slice", "cells"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for b in blocks(batches, 0):
            words, sizes = word_hashes(b.column(0))
            _, place, anchor = windows(words[0], sizes, length, gram)
            held.append(anchor[np.diff(place, prepend=-1) != 0])
            if sum(map(len, held)) > HELD:
                yield sliced(held)
                held = []
        if sum(map(len, held)):
            yield sliced(held)

    return run


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which cells of each slice are counted twice or more; rows come sorted by slice."""
    row = lambda: pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([np.packbits(twice).tobytes()])], ["slice", "bits"])
    at = once = twice = None
    for b in batches:
        for part, raw in zip(b.column(0).to_pylist(), b.column(1)):
            if part != at:
                if at is not None and twice.any():
                    yield row()
                at, once, twice = part, np.zeros(1 << SLICE_BITS, bool), np.zeros(1 << SLICE_BITS, bool)
            found = np.frombuffer(raw.as_buffer(), "<u2")
            twice[found[once[found]]] = True
            twice[found[1:][found[1:] == found[:-1]]] = True
            once[found] = True
    if at is not None and twice.any():
        yield row()


def repeated_cells(docs: DataFrame, length: int, gram: int, bits: int) -> bytes:
    """One bit for each cell of the merged sketch of ``docs(data)``: counted more than once."""
    counted = docs.select("data").mapInArrow(_count(length, gram, bits), "slice int, cells binary")
    merged = counted.repartition("slice").sortWithinPartitions("slice").mapInArrow(_merge, "slice int, bits binary")
    out, size = bytearray(len(ROW_FACTORS) << bits - 3), 1 << SLICE_BITS - 3
    for part in merged.collect():
        out[part["slice"] * size : (part["slice"] + 1) * size] = part["bits"]
    return bytes(out)


def _copies(a: np.ndarray, b: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which windows, given by two hashes of their words, have an equal one before them."""
    by = np.lexsort((start, doc, b, a))
    new = np.append(True, (a[by][1:] != a[by][:-1]) | (b[by][1:] != b[by][:-1]))[: len(by)]
    first = by[np.flatnonzero(new)[np.cumsum(new) - 1]]
    out = np.empty(len(by), bool)
    out[by] = (doc[by] != doc[first]) | (start[by] != start[first])
    return out


def repeated_windows(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, bits: int = CELL_BITS) -> DataFrame:
    """``(doc_id, start, windows)``: runs of windows of ``docs(doc_id, data)`` that also start earlier; ``start`` counts words."""
    docs = docs.filter("doc_id is not null")
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, length, gram, bits))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = np.frombuffer(sketch.value, np.uint8)
        for part in blocks(batches, 1):
            words, sizes = word_hashes(part.column(1))
            at, _, anchor = windows(words[0], sizes, length, gram)
            repeated = np.ones(len(at), bool)
            for cell in cells(anchor, bits):
                repeated &= (flags[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)
            at = at[repeated]
            a, b = (_runs_hashed(w, length)[at] for w in words)
            text = np.repeat(np.arange(len(sizes)), sizes)[at]
            doc, start = part.column(0).to_numpy()[text], at - (np.cumsum(sizes) - sizes)[text]
            copy = _copies(a, b, doc, start)
            # a copy is settled: runs of them are one row with a group of its own, so a passage
            # that very many documents share sends one row per block to the task of its group
            head = ~copy | np.append(True, ~copy[:-1] | (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1))[: len(copy)]
            settled = np.diff(np.flatnonzero(np.append(head, True))) * copy[head]
            a, b, doc, start, copy = (c[head] for c in (a, b, doc, start, copy))
            own = (doc * 1_000_003 + start).astype(np.uint64) * np.uint64(ROW_FACTORS[0])
            cols = [np.where(copy, own, a).view(np.int64), np.where(copy, 0, b).view(np.int64), doc, start.astype(np.int32), settled.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in cols], ["a", "b", "doc_id", "start", "settled"])

    found = docs.select("doc_id", "data").mapInArrow(look_up, "a long, b long, doc_id long, start int, settled int")
    alike = Window.partitionBy("a", "b").orderBy("doc_id", "start")
    late = found.withColumn("late", F.rank().over(alike) > 1).filter("late or settled > 0")
    return late.select("doc_id", "start", F.greatest("settled", F.lit(1)).alias("windows"))


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, gram: int = GRAM, bits: int = CELL_BITS
) -> DataFrame:
    """Every document without the words of passages that occur earlier.

    Returns ``(doc_id, n_words, removed, kept)``: the number of words, the
    maximal removed runs of words as an array of ``(start, end)``, and the kept
    words joined by one space.  Words are parted by ASCII white space and
    compared as they are.  A word goes when ``length`` consecutive words over it
    also start in a document of smaller id, or further left in its own.

    Null text counts as empty.  Rows that repeat an id with the same text are
    one document and are returned as often as they come; rows without id stay
    whole; an empty table gives an empty result.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("data")
    )
    late = repeated_windows(rows, length, gram, bits).groupBy(F.col("doc_id").alias("id")).agg(
        F.collect_list("start").alias("starts"), F.collect_list("windows").alias("windows")
    )

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches, 1):
            sizes, removed, kept = [], [], []
            for data, starts, runs in zip(b.column(1), b.column(2), b.column(3)):
                words = bytes(data.as_buffer()).split()
                edge = np.zeros(len(words) + 1, np.int64)
                if starts.is_valid:
                    at = starts.values.to_numpy()
                    np.add.at(edge, at, 1)
                    np.add.at(edge, at + runs.values.to_numpy() + (length - 1), -1)
                gone = np.cumsum(edge) > 0
                turns = np.flatnonzero(np.diff(gone, prepend=False)).tolist()
                runs = list(zip(turns[::2], turns[1::2]))
                for start, end in reversed(runs):
                    del words[start:end]
                sizes.append(len(gone) - 1)
                removed.append([{"start": s, "end": e} for s, e in runs])
                kept.append(b" ".join(words))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            cols = [b.column(0), pa.array(sizes, pa.int64()), pa.array(removed, kind), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(cols, ["doc_id", "n_words", "removed", "kept"])

    found = rows.join(late, F.col("doc_id").eqNullSafe(F.col("id")), "left").select("doc_id", "data", "starts", "windows")
    return found.mapInArrow(cut_out, "doc_id long, n_words long, removed array<struct<start:long,end:long>>, kept string")
