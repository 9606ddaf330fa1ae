"""Near-duplicate embeddings by cross-polytope hashing.

A fast pseudo-random rotation (signs and Hadamard transforms, three times)
turns a vector; its hash is the signed axis that it comes closest to.  Two
hashes name a bucket.  Besides its own bucket, a vector is also listed in the
next likely ones (multiprobe), in several tables.  Every pair that shares a
bucket is verified by its cosine and counted once, in its first shared bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrisk.llm.common import components, cut, whole_keys
from fleetrisk.session import ship_package

COSINE = 0.9
TABLES = 6
PROBES = 4
BLOCK_ROWS = 1024


def _hadamard(x: np.ndarray) -> np.ndarray:
    span = 1
    while span < x.shape[1]:
        x = x.reshape(len(x), -1, 2, span)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], 2).reshape(len(x), -1)
        span *= 2
    return x / np.sqrt(x.shape[1])


def buckets(x: np.ndarray, tables: int = TABLES, probes: int = PROBES) -> np.ndarray:
    """``tables * probes`` buckets of each row of ``x``, those of a table side by side."""
    size = 1 << max(1, int(x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, size - x.shape[1])))
    signs = np.random.default_rng(0).choice([-1.0, 1.0], (tables, 2, 3, size))
    out = np.empty((len(x), tables, probes), np.int64)
    for t in range(tables):
        axes, margins = [], []
        for h in range(2):
            turned = x
            for s in signs[t, h]:
                turned = _hadamard(turned * s)
            near = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :probes]
            value = np.take_along_axis(turned, near, 1)
            axes.append(2 * near + (value < 0))
            margins.append(np.abs(value[:, :1]) - np.abs(value))
        # the likeliest pairs of axes are those that lose least against the closest ones
        loss = (margins[0][:, :, None] ** 2 + margins[1][:, None, :] ** 2).reshape(len(x), -1)
        code = (axes[0][:, :, None] * 2 * size + axes[1][:, None, :]).reshape(len(x), -1)
        best = np.argsort(loss, axis=1, kind="stable")[:, :probes]
        out[:, t] = np.take_along_axis(code, best, 1) + t * (2 * size) ** 2
    return out.reshape(len(x), -1)


def _pairs(ids, x, lists, mine, theirs, bucket, cosine):
    """Verified pairs between two sets of rows, and which of them this bucket counts."""
    i, j = np.nonzero(x[mine] @ x[theirs].T >= cosine)
    i, j = mine[i], theirs[j]
    fresh = ids[i] < ids[j]
    i, j = i[fresh], j[fresh]
    counted = np.ones(len(i), bool)
    for a in range(lists.shape[1]):  # a bucket shared before this one has counted the pair
        held = lists[i, a]
        counted &= ~((held < bucket) & (lists[j] == held[:, None]).any(1))
    return i, j, counted


def _verify(cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches):
            cell = table.column("cell").to_numpy()
            starts = np.flatnonzero(np.diff(cell, prepend=cell[0] - 1))
            ends = np.append(starts[1:], len(cell))
            for s, e in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
                part = table.slice(s, e - s).combine_chunks()
                ids, copies = part.column("vec_id").to_numpy(), part.column("copies").to_numpy()
                x, lists = (part.column(c).combine_chunks().flatten().to_numpy().reshape(e - s, -1) for c in ("unit", "buckets"))
                side = part.column("side").to_numpy()
                bucket = part.column("bucket")[0].as_py()
                left, right = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
                links, root = np.zeros(e - s, np.int64), np.arange(e - s)
                found = [_pairs(ids, x, lists, a, b, bucket, cosine) for a, b in ([(left, right)] if (side == 2).all() else [(left, right), (right, left)])]
                i, j, counted = (np.concatenate(c) for c in zip(*found))
                np.add.at(links, i[counted], copies[j[counted]])
                np.add.at(links, j[counted], copies[i[counted]])
                while (root[i] != root[j]).any():
                    low = np.minimum(root[i], root[j])
                    np.minimum.at(root, i, low)
                    np.minimum.at(root, j, low)
                linked = np.flatnonzero((links > 0) | (root != np.arange(e - s)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[linked]), pa.array(links[linked]), pa.array(ids[root[linked]])], ["vec_id", "links", "near"]
                )

    return run


def near_duplicates(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = COSINE,
    tables: int = TABLES, probes: int = PROBES,
) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row.

    ``n_links`` counts the other vectors found with at least ``cosine``,
    equal ones included; ``component_id`` is the smallest id reachable over
    links.  Null, zero and empty vectors and those with null or non-finite
    components link with nothing.  Equal vectors are compared once, and a
    bucket of many vectors is split into blocks that are compared pairwise.
    An empty table gives an empty result.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    sound = F.expr("size(v) > 0 and forall(v, c -> c is not null and not isnan(c) and abs(c) < double('infinity')) and exists(v, c -> c <> 0)")
    usable = F.when(F.coalesce(sound, F.lit(False)), F.col("v"))
    classes = rows.select("vec_id", usable.alias("v")).filter("v is not null and vec_id is not null")
    classes = cut(classes.groupBy("v").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes = b.column(0).value_lengths().to_numpy()
            for size in np.unique(sizes):  # only vectors of one length can be compared
                part = b.filter(pa.array(sizes == size))
                x = part.column(0).flatten().to_numpy().reshape(-1, size)
                x = x / np.abs(x).max(1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                found = buckets(x, tables, probes) + (int(size) << 40)
                yield pa.RecordBatch.from_arrays([part.column(1), part.column(2), pa.array(list(x)), pa.array(list(found))], ["vec_id", "copies", "unit", "buckets"])

    placed = classes.select("v", "vec_id", "copies").mapInArrow(listed, "vec_id long, copies long, unit array<double>, buckets array<long>")
    placed = placed.withColumn("bucket", F.explode("buckets"))
    blocks = placed.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"), F.count("*").alias("n"))
    split = placed.join(blocks.filter("n > 1"), "bucket").withColumn("own", F.expr("int(pmod(xxhash64(vec_id), blocks))"))
    # block a meets block b in the cell (a, b) with a <= b; on the diagonal a block meets itself
    cells = split.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
        "bucket", "vec_id", "copies", "unit", "buckets",
        F.expr("case when own = other then 2 when own < other then 0 else 1 end").alias("side"),
    )
    found = cut(cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(_verify(cosine), "vec_id long, links long, near long"))
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("near").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    told = classes.join(links, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left").select(
        "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    )
    out = rows.select("vec_id", usable.alias("v")).join(told, "v", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
