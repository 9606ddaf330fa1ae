"""Byte-level BPE encoding and decoding of whole texts.

A long text is dealt out in chunks that overlap.  Every chunk is split into
pre-tokens on its own; where the splits of two neighbours first agree in their
overlap, the text is cut.  The pieces are then encoded in as many tasks as
there are pieces, and give the ids of the whole text when put together.  Only
a single pre-token longer than the overlap keeps two chunks in one piece.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.session import ship_package

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 1 << 16
OVERLAP = 1 << 10
OUT_IDS = 1 << 20
_PRE_TOKENS = regex.compile(PATTERN)
#: Places that no pre-token runs over, so that every split of the text has a boundary there.
_SURE = regex.compile(r"(?<=\p{L})\P{L}|(?<=\p{N})\P{N}|(?<=\S)\s")
#: A boundary is only known when the pattern saw this many characters after it.
_SEEN = 3
#: White space that tiktoken's pattern matching should not backtrack over.
LONG_SPACE = 10_000
_LONG_SPACE = regex.compile(r"(?<!\s)\s{%d,}" % LONG_SPACE)


@lru_cache(4)
def load_encoding(ranks_file: str, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The encoding whose merge ranks a ``.tiktoken`` file lists, without special tokens."""
    with open(ranks_file, "rb") as f:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def token_ids(text: str, ranks_file: str) -> list[int]:
    """The ids of a whole text, however long its runs of white space are."""
    enc = load_encoding(ranks_file)
    if len(text) < LONG_SPACE:
        return enc.encode_ordinary(text)
    ids, at = [], 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))  # the last one goes with what follows
        ids += enc.encode_ordinary(text[at : run.start()])
        ids += load_encoding(ranks_file, r"[\s\S]+").encode_ordinary(text[run.start() : end])
        at = end
    return ids + enc.encode_ordinary(text[at:])


def boundaries(text: str, chunk: int, overlap: int, first: bool) -> tuple[list[int], list[int]]:
    """Where pre-tokens start in the overlaps of a chunk with the one before and the one after.

    The latter are counted from the next chunk's start.  They are left out
    when the split may still depend on where this chunk starts.
    """
    ends = [0, *(m.end() for m in _PRE_TOKENS.finditer(text) if m.end() <= len(text) - _SEEN)]
    sure = first or _SURE.search(text, 0, chunk)
    return [e for e in ends if e < overlap], [e - chunk for e in ends if e >= chunk and sure]


def encode(
    docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK, overlap: int = OVERLAP
) -> DataFrame:
    """``(doc_id, ids)``: the token ids of every whole text.

    Texts of over ``chunk`` characters are encoded in pieces; ``overlap`` must be less than ``chunk``.

    Null and empty texts have no ids.  Repeated rows are encoded as often as
    they come; an empty table gives an empty result.  ``ranks_file`` must be
    readable on the workers.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    long = F.length("text") > chunk

    def cut_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i, value in enumerate(b.column(2)):
                text = value.as_py()
                parts = [text[at : at + chunk + overlap] for at in range(0, len(text), chunk)]
                same = pa.array([i] * len(parts))
                cols = [b.column(0).take(same), b.column(1).take(same), pa.array(range(len(parts)), pa.int32()), pa.array(parts)]
                yield pa.RecordBatch.from_arrays(cols, ["row", "doc_id", "part", "text"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [boundaries(t.as_py(), chunk, overlap, part == 0) for part, t in zip(b.column(2).to_pylist(), b.column(3))]
            sides = [pa.array(side, pa.list_(pa.int32())) for side in zip(*found)] if found else [pa.array([], pa.list_(pa.int32()))] * 2
            yield pa.RecordBatch.from_arrays([*b.columns, *sides], [*b.schema.names, "head", "tail"])

    def to_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            start, held, size = 0, [], 0
            for i, text in enumerate(b.column(b.num_columns - 1), 1):
                held.append(token_ids(text.as_py(), ranks_file))
                size += len(held[-1])
                if size >= OUT_IDS or i == b.num_rows:
                    keys = [c.slice(start, i - start) for c in b.columns[:-1]]
                    yield pa.RecordBatch.from_arrays([*keys, pa.array(held, pa.list_(pa.int32()))], [*b.schema.names[:-1], "ids"])
                    start, held, size = i, [], 0

    short = rows.filter(~long).mapInArrow(to_ids, f"doc_id {kind}, ids array<int>")
    chunks = (
        rows.filter(long)
        .select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
        .mapInArrow(cut_up, f"row long, doc_id {kind}, part int, text string")
        .repartition("row", "part")
        .mapInArrow(split, f"row long, doc_id {kind}, part int, text string, head array<int>, tail array<int>")
    )
    order = Window.partitionBy("row").orderBy("part")
    agreed = F.array_min(F.array_intersect("head", F.lag("tail").over(order)))
    start, end = F.coalesce("cut", F.lit(0)), F.coalesce(F.lead("cut").over(order), F.lit(0)) + chunk
    pieces = (
        chunks.withColumn("cut", agreed)
        .select("row", "doc_id", "part", F.count("cut").over(order).alias("piece"), F.col("text").substr(start + 1, end - start).alias("text"))
        .groupBy("row", "doc_id", "piece")
        .agg(F.array_sort(F.collect_list(F.struct("part", "text"))).alias("parts"))
        .select("row", "doc_id", "piece", F.array_join("parts.text", "").alias("text"))
    )
    encoded = pieces.mapInArrow(to_ids, f"row long, doc_id {kind}, piece long, ids array<int>")
    whole = encoded.groupBy("row", "doc_id").agg(F.array_sort(F.collect_list(F.struct("piece", "ids"))).alias("pieces"))
    return short.unionByName(whole.select("doc_id", F.flatten("pieces.ids").alias("ids")))


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``encoded(..., ids)`` with ``decoded``: the raw bytes of the ids, concatenated."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = load_encoding(ranks_file)
        for b in batches:
            raw = [enc.decode_bytes(ids.values.to_numpy().tolist()) for ids in b.column("ids")]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(raw, pa.binary())], [*b.schema.names, "decoded"])

    ship_package(encoded.sparkSession)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInArrow(run, f"{fields}, decoded binary")
