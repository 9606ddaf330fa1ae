"""Packing documents into training sequences along a space-filling curve.

A document's bag of hashed token ids is projected to three dimensions, its
place in that cube is turned into a Hilbert key, and the documents are sorted
by that key across the cluster.  Neighbours on the curve have similar words,
so a sequence filled with consecutive documents stays on topic.  Documents
are cut wherever a sequence is full, so no room is left inside a partition.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrisk.llm.bpe import load_encoding, token_ids
from fleetrisk.llm.common import shared_folder
from fleetrisk.session import ship_package

LENGTH = 2048
END_ID = 1
HASHED = 1 << 12
DIMS, BITS = 3, 10


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Hilbert-curve positions of integer ``points`` (n x d), each below ``2**bits``."""
    x = points.astype(np.int64).T.copy()
    dims = len(x)
    q = 1 << (bits - 1)
    while q > 1:  # undo the rotations of the larger cubes
        low = q - 1
        for i in range(dims):
            turned = (x[i] & q) != 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        flip ^= np.where((x[-1] & q) != 0, q - 1, 0)
        q >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(dims):
            key = key << 1 | (x[i] >> b & 1)
    return key


def curve_keys(docs: list[np.ndarray]) -> np.ndarray:
    """Hilbert keys of documents given as arrays of token ids."""
    axes = np.random.default_rng(0).standard_normal((HASHED, DIMS)).astype(np.float32)
    at = np.zeros((len(docs), DIMS))
    for i, ids in enumerate(docs):
        if len(ids):
            counts = np.bincount(ids % HASHED, minlength=HASHED).astype(np.float32)
            at[i] = counts @ axes / np.linalg.norm(counts)
    cube = (np.arctan(at) / np.pi + 0.5) * (1 << BITS)
    return hilbert_keys(np.clip(cube, 0, (1 << BITS) - 1))


def _tokenized(docs: DataFrame, ranks_file: str, id_col: str, text_col: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = load_encoding(ranks_file)
        for b in batches:
            for at in range(0, b.num_rows, 512):
                part = b.slice(at, 512)
                ids = [np.array(token_ids(t.as_py() or "", ranks_file), np.uint32) for t in part.column(1)]
                kept = [np.append(x, END_ID).astype("<u2" if enc.n_vocab <= 1 << 16 else "<u4").tobytes() for x in ids]
                arrays = [pa.array(curve_keys(ids)), part.column(0), pa.array(kept, pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, ["key", "doc_id", "ids"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"key long, doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary")


def _fill(length: int, width: str):
    """Cuts a sorted stream of documents into full sequences; the last, partly
    filled one becomes shorter sequences whose lengths are powers of two."""

    def sized(total: int) -> list[int]:
        return [length] if total == length else [1 << b for b in range(total.bit_length() - 1, -1, -1) if total >> b & 1]

    def close(held: list, first: int) -> tuple[list, int]:
        """Pieces of the sequences that ``held`` documents' parts fill."""
        rows, sizes, offset, seq = [], sized(sum(len(x[3]) for x in held)), 0, first
        for doc, total, start, ids in held:
            while len(ids):
                take = min(len(ids), sizes[seq - first] - offset)
                rows.append((doc, start, take, total, seq, offset, ids[:take].astype("<u4").tobytes()))
                start, ids, offset = start + take, ids[take:], offset + take
                if offset == sizes[seq - first]:
                    seq, offset = seq + 1, 0
        return rows, seq

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        types = [pa.null(), *[pa.int64()] * 5, pa.binary()]
        table = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
        seq, held, room, out = TaskContext.get().partitionId() << 40, [], length, []
        for b in batches:
            types[0] = b.schema.field(0).type
            for doc, raw in zip(b.column(0).to_pylist(), b.column(1)):
                ids = np.frombuffer(raw.as_buffer(), width)
                total, start = len(ids), 0
                while start < total:
                    take = min(room, total - start)
                    held.append((doc, total, start, ids[start:start + take]))
                    start, room = start + take, room - take
                    if not room:
                        rows, seq = close(held, seq)
                        out += rows
                        held, room = [], length
                if len(out) >= 2048:
                    yield table(out)
                    out = []
        out += close(held, seq)[0] if held else []
        if out:
            yield table(out)

    return run


def pack(
    docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH
) -> DataFrame:
    """Pieces of all documents, laid out gapless in sequences of ``length`` tokens.

    One row per piece: ``doc_id``, ``start`` and ``length`` in the document's
    ids, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and the
    piece's ``ids`` as little-endian unsigned 32-bit numbers.  Every document
    ends with the id 1, so null and empty texts have one token.  ``length``
    must be a power of two.  Ids may be of any type that can be sorted, such as
    a struct of several columns.  Repeated rows are packed as often as they come;
    an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    width = "<u2" if load_encoding(ranks_file).n_vocab <= 1 << 16 else "<u4"
    path = f"{shared_folder(docs.sparkSession)}/tokens-{uuid.uuid4().hex}"
    _tokenized(docs, ranks_file, id_col, text_col).write.parquet(path)
    tokens = docs.sparkSession.read.parquet(path)
    kind = tokens.schema["doc_id"].dataType.simpleString()
    return (
        tokens
        .repartitionByRange("key", "doc_id")
        .sortWithinPartitions("key", "doc_id")
        .select("doc_id", "ids")
        .mapInArrow(
            _fill(length, width),
            f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
        )
    )
