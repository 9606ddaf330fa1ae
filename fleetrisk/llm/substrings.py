"""Removal of long byte strings that occur earlier in the corpus.

Every window of ``length`` bytes is filed under its anchor: the leftmost
k-gram of smallest hash in it.  Equal windows have equal anchors, so only
text around anchors that occur more than once needs comparing.  Consecutive
windows with one anchor form a segment.  A segment that occurs again as a
whole repeats as a whole; the first copies of the different segments of one
anchor meet in one task, which builds their suffix array and reads off, from
the common prefixes of adjacent suffixes, which windows repeat.  Where an
anchor has very many different segments, their windows are dealt out by their
hashes instead, so that no task holds them all.

The suffix array is sorted in two stages: only suffixes smaller than their
successor are sorted directly, all others get their place by scanning the
buckets in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.llm.common import cut, whole_keys
from fleetrisk.session import ship_package

LENGTH = 100
GRAM = 20
BLOCK_BYTES = 1 << 21
#: Up to so many different segments of one anchor are compared in one task.
CROWDED = 10_000


def _gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A mixed 64-bit hash of every ``size`` consecutive bytes."""
    power, done, total, span = data.astype(np.uint64) + np.uint64(1), 0, None, 1
    factor = 0x9E3779B97F4A7C15
    while True:
        mult = np.uint64(factor)
        if size & span:  # the hash of a gram joins those of its power-of-two parts
            total = power if total is None else total[: len(data) - done - span + 1] * mult + power[done : len(data) - span + 1]
            done += span
        if done == size:
            break
        mixed = power * mult
        mixed ^= mixed >> np.uint64(29)
        power, span = mixed[:-span] + power[span:], span * 2
        factor = factor * factor % (1 << 64)
    total = (total ^ total >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return total ^ total >> np.uint64(32)


def segments(data: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(anchor hash, first window, number of windows)`` of each segment of ``data``."""
    if len(data) < length:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = _gram_hashes(data, gram)
    low = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    width, span = length - gram + 1, 1
    while span * 2 <= width:
        low, span = np.minimum(low[:-span], low[span:]), span * 2
    if width > span:
        low = np.minimum(low[: len(low) - (width - span)], low[width - span :])
    anchor = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.flatnonzero(np.diff(anchor, prepend=-1))
    return hashes[anchor[starts]], starts, np.diff(starts, append=len(anchor))


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as one number that sorts like them."""
    padded = np.append(text, np.zeros(8, text.dtype)).astype(np.uint64)
    out = np.zeros(len(text), np.uint64)
    for i in range(8):
        out = out << np.uint64(8) | padded[i : i + len(text)]
    return out


def _sort_directly(words: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """``at`` sorted by the ``depth`` bytes from each position on, ties by position."""
    order = at[np.argsort(words[at], kind="stable")]
    first = np.diff(words[order], prepend=words[order[:1]] - np.uint64(1)) != 0
    group = np.cumsum(first)
    for skip in range(8, depth, 8):
        size = np.bincount(group)
        tied = np.flatnonzero(size[group] > 1)
        if not len(tied):
            break
        key = words[np.minimum(order[tied] + skip, len(words) - 1)]
        by = np.lexsort((key, group[tied]))
        order[tied], key = order[tied][by], key[by]
        first = np.ones(len(order), bool)
        first[1:] = group[1:] != group[:-1]
        again = np.flatnonzero(np.diff(tied) == 1) + 1
        first[tied[again]] |= key[again] != key[again - 1]
        group = np.cumsum(first)
    return order


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` (bytes; the last one smallest and unique) ordered
    by at least the ``depth`` bytes from each on."""
    n = len(text)
    step = np.sign(np.diff(text.astype(np.int16)))  # 1: smaller than the successor
    turn = np.where(step != 0, np.arange(n - 1), n - 1)
    turn = np.minimum.accumulate(turn[::-1])[::-1]
    falls = np.append(np.append(step, 1)[turn] < 0, False)
    direct = _sort_directly(_words(text), np.flatnonzero(~falls), depth)
    heads = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []

    def induce(done: np.ndarray) -> None:
        before = done[done > 0] - 1
        before = before[falls[before]]
        letters = text[before]
        by = np.argsort(letters, kind="stable")
        before, letters = before[by], letters[by]
        cuts = np.flatnonzero(np.diff(letters)) + 1
        for part in np.split(before, cuts) if len(before) else []:
            waiting[text[part[0]]].append(part)

    for letter in range(256):
        while waiting[letter]:
            part = np.concatenate(waiting[letter])
            waiting[letter] = []
            out.append(part)
            induce(part)
        part = direct[heads[letter] : heads[letter + 1]]
        if len(part):
            out.append(part)
            induce(part)
    return np.concatenate(out)


def repeated_windows(texts: list[bytes], windows: np.ndarray, length: int) -> list[np.ndarray]:
    """For each text, which of its first ``windows`` windows occur in an earlier
    text or further left in the same one."""
    sizes = np.array([len(t) for t in texts])
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])
    # zero bytes part the texts; a window never reaches across one, so zero bytes inside a text do no harm
    joined = np.frombuffer(b"\0".join([*texts, b""]), np.uint8)
    edge = np.zeros(starts[-1] + 1, np.int64)
    np.add.at(edge, starts[:-1], 1)
    np.add.at(edge, starts[:-1] + windows, -1)
    inside = np.cumsum(edge)[:-1] > 0
    order = suffix_array(np.append(joined, np.uint8(0)), length)
    order = order[order < len(joined)]
    order = order[inside[order]]
    words = _words(joined)
    same = np.ones(max(0, len(order) - 1), bool)  # the common prefix with the next suffix reaches the length
    for skip in [*range(0, length - 7, 8), length - 8]:
        left = np.flatnonzero(same)
        same[left] = words[order[left] + skip] == words[order[left + 1] + skip]
    group = np.cumsum(np.append(True, ~same)) - 1 if len(order) else np.empty(0, int)
    first = np.full(group[-1] + 1 if len(group) else 0, len(joined))
    np.minimum.at(first, group, order)
    repeats = np.zeros(len(joined), bool)
    repeats[order[order > first[group]]] = True
    return [repeats[s : s + w] for s, w in zip(starts, windows)]


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edge = np.diff(flags.astype(np.int8), prepend=0, append=0)
    return np.flatnonzero(edge > 0), np.flatnonzero(edge < 0)


def _compare(length: int):
    def spans(tables: list[pa.Table]) -> pa.RecordBatch:
        t = pa.concat_tables(tables)
        doc, start, windows = (t.column(i).to_numpy() for i in (1, 2, 3))
        by = np.lexsort((start, doc))
        texts = t.column(4).take(pa.array(by)).to_pylist()
        rows = []
        for i, flags in zip(by, repeated_windows(texts, windows[by], length)):
            rows += [(doc[i], start[i] + a, start[i] + b - 1 + length) for a, b in zip(*_runs(flags))]
        cols = list(zip(*rows)) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in cols], ["doc_id", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for table in whole_keys(batches):
            held.append(table)
            if sum(t.nbytes for t in held) > BLOCK_BYTES:
                yield spans(held)
                held = []
        if held:
            yield spans(held)

    return run


def _known_copies(anchor, whole, doc, start, windows) -> pa.RecordBatch:
    """Segments, with those marked that a batch already shows to be copies.

    Copies need no comparing any more, so they leave their anchor for one of
    their own: a passage that very many documents share sends one row per
    batch to the task of its anchor.
    """
    by = np.lexsort((start, doc, whole, anchor))
    anchor, whole, doc, start, windows = (c[by] for c in (anchor, whole, doc, start, windows))
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1]))
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    copy = (doc != doc[first]) | (start != start[first])
    own = (doc * 1_000_003 + start).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    cols = [np.where(copy, own, anchor).view(np.int64), whole.view(np.int64), doc, start.astype(np.int32), windows.astype(np.int32), copy]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in cols], ["anchor", "segment", "doc_id", "start", "windows", "copy"])


def _repeats_by_window(texts: DataFrame, length: int) -> DataFrame:
    """``(doc_id, start, end)`` of every window of ``texts(anchor, doc_id, start,
    windows, data)`` that also starts earlier under the same anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows:
                continue
            anchor, doc, start = (b.column(i).to_numpy() for i in range(3))
            hashes = [_gram_hashes(np.frombuffer(x.as_buffer(), np.uint8), length) for x in b.column(4)]
            sizes = np.array([len(h) for h in hashes])
            at = np.repeat(start, sizes) + np.concatenate([np.arange(n) for n in sizes])
            yield _known_copies(np.concatenate(hashes), np.repeat(anchor.view(np.uint64), sizes), np.repeat(doc, sizes), at, np.ones(len(at), int))

    found = texts.mapInArrow(run, "anchor long, segment long, doc_id long, start int, windows int, copy boolean")
    alike = Window.partitionBy("anchor", "segment").orderBy("doc_id", "start")
    start = F.col("start").cast("long")
    return found.withColumn("copy", F.col("copy") | (F.rank().over(alike) > 1)).filter("copy").select(
        "doc_id", start.alias("start"), (start + length).alias("end")
    )


def repeated_spans(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``(doc_id, start, end)`` byte spans of ``docs(doc_id, data)`` that are
    covered by windows of ``length`` bytes which also start earlier."""

    def cut_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            parts = []
            for doc, data in zip(b.column(0), b.column(1)):
                raw = data.as_buffer()
                if not doc.is_valid or raw.size < length:
                    continue
                anchor, start, windows = segments(np.frombuffer(raw, np.uint8), length, gram)
                view = memoryview(raw)
                ends = (start + windows + (length - 1)).tolist()
                whole = np.fromiter(
                    (xxhash.xxh3_64_intdigest(view[s:e]) for s, e in zip(start.tolist(), ends)), np.uint64, len(start)
                )
                parts.append((anchor, whole, np.full(len(start), doc.as_py()), start, windows))
            if parts:
                yield _known_copies(*map(np.concatenate, zip(*parts)))

    found = docs.mapInArrow(cut_up, "anchor long, segment long, doc_id long, start int, windows int, copy boolean")
    alike = Window.partitionBy("anchor", "segment").orderBy("doc_id", "start")
    anchor = Window.partitionBy("anchor")
    marked = cut(
        found.withColumn("copy", F.col("copy") | (F.rank().over(alike) > 1))
        .withColumn("varied", F.min("segment").over(anchor) != F.max("segment").over(anchor))
        .withColumn("crowded", F.count(F.when(~F.col("copy"), 1)).over(anchor) > CROWDED)
        .filter("copy or varied")
        .select("anchor", "doc_id", "start", "windows", "copy", "crowded")
    )
    ends = (F.col("start") + F.col("windows") + (length - 1)).cast("long").alias("end")
    copies = marked.filter("copy").select("doc_id", F.col("start").cast("long").alias("start"), ends)

    def texts(firsts: DataFrame) -> DataFrame:
        return docs.join(firsts.withColumnRenamed("doc_id", "id"), F.col("doc_id").eqNullSafe(F.col("id"))).select(
            "anchor", "doc_id", "start", "windows", F.expr(f"substring(data, start + 1, windows + {length - 1})").alias("data")
        )

    compared = (
        texts(marked.filter("not copy and not crowded")).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare(length), "doc_id long, start long, end long")
    )
    found, crowded = copies.unionByName(compared), marked.filter("not copy and crowded")
    return found if crowded.isEmpty() else found.unionByName(_repeats_by_window(texts(crowded), length))


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, whole_characters: bool = False
) -> DataFrame:
    """Every document without the bytes of strings that occur earlier.

    Returns ``(doc_id, n_bytes, removed, kept)``: the text's length in UTF-8
    bytes, the maximal removed runs as an array of ``(start, end)``, and the
    remaining bytes.  A byte goes when a string of ``length`` bytes over it
    also starts in a document of smaller id, or further left in its own.
    Null text counts as empty.  Rows that repeat an id with the same text are
    one document and are returned as often as they come; rows without id stay
    whole; an empty table gives an empty result.  With ``whole_characters``, what a cut leaves of a
    character goes too, so ``kept`` is valid UTF-8.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("data")
    )
    spans = repeated_spans(rows, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            removed, kept = [], []
            for data, found in zip(b.column(1), b.column(2)):
                raw = np.frombuffer(data.as_buffer(), np.uint8)
                if not found.is_valid:
                    removed.append([])
                    kept.append(data.as_py())
                    continue
                edge = np.zeros(len(raw) + 1, np.int64)
                np.add.at(edge, found.values.field(0).to_numpy(), 1)
                np.add.at(edge, found.values.field(1).to_numpy(), -1)
                gone = np.cumsum(edge[:-1]) > 0
                rest = raw[~gone].tobytes() if not whole_characters else None
                starts, ends = _runs(gone)
                if rest is None:
                    parts = np.split(raw, np.stack([starts, ends], 1).ravel())[::2]
                    rest = b"".join(p.tobytes().decode("utf-8", "ignore").encode() for p in parts)
                removed.append([{"start": s, "end": e} for s, e in zip(starts.tolist(), ends.tolist())])
                kept.append(rest)
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            sizes = pa.array([len(x.as_buffer()) for x in b.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [b.column(0), sizes, pa.array(removed, kind), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"]
            )

    # null-safe like the join that fetches the segments' texts, so both use one shuffle of the documents
    found = rows.join(spans.withColumnRenamed("doc_id", "id"), F.col("doc_id").eqNullSafe(F.col("id")), "left")
    return found.select("doc_id", "data", "spans").mapInArrow(
        run, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    )
