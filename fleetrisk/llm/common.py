"""Helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate tables that driver and executors share.

    A local session without a checkpoint folder gets one of its own; a
    cluster session falls back to a folder in its warehouse.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        local = sc.master.startswith("local[") or sc.master == "local"
        sc.setCheckpointDir(
            tempfile.mkdtemp(prefix="run-") if local else f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
        )
    return sc.getCheckpointDir()


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, compression: str | None = None) -> DataFrame:
    """``df`` computed once and kept as a table in the shared folder; it takes
    less room than :func:`cut` and can be read by column."""
    path = f"{shared_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.parquet(path)


def blocks(batches: Iterator[pa.RecordBatch], column: int, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Slices of about ``size`` bytes of text in ``column``; a longer text is a slice of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = np.cumsum(sizes) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def numbered(words: Iterable, count: int | None = None) -> tuple[np.ndarray, dict]:
    """Each word's number, and the distinct words in the order of their numbers."""
    seen: dict = {}
    return np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, -1 if count is None else count), seen


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges(a, b)`` as ``(node, component)``.

    ``component`` is the smallest node reachable; nodes without an edge to
    another node are not listed.  Each round points every node at the
    smallest neighbour it knows (first from above, then from below), so the
    number of rounds grows with the logarithm of the longest path.  Minima
    are pre-aggregated before the shuffle and hub nodes meet their minimum
    in a join, which Spark splits when it is skewed.
    """
    hi, lo = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    star = cut(edges.filter("a <> b").select(hi, lo).distinct())
    mark = None
    while True:
        both = star.unionByName(star.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        down = both.filter("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = down.groupBy("u").agg(F.min("v").alias("m"))
        across = down.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u <> v")
        star = cut(across.unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        now = star.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            return star.select(F.col("u").alias("node"), F.col("v").alias("component"))
        mark = now


def whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Re-cut a stream sorted by its first column so that no key spans two tables."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        key = table.column(0).to_numpy()
        start = int(key.searchsorted(key[-1]))
        if start:
            yield table.slice(0, start)
        held = table.slice(start)
    if held is not None:
        yield held
