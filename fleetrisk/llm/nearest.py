"""Exact top-k search by inner product with one KD-tree per shard.

A tree halves its shard at the median of the widest dimension and keeps the
tight box of every node.  A query visits nodes best first, by the largest
inner product that a box allows, and stops where that falls below its k-th
score.  Every query is first answered in one shard; the k-th score found
there goes with it to all others.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.llm.common import cut, whole_keys
from fleetrisk.session import ship_package

SHARD_ROWS = 8192
QUERY_ROWS = 2048
LEAF_ROWS = 128


class Tree:
    """A KD-tree over integer vectors; ``ids`` must ascend for ties to go to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.nodes: list[tuple[np.ndarray, np.ndarray, int, int, np.ndarray | None]] = []
        self._add(np.arange(len(ids)))

    def _add(self, rows: np.ndarray) -> int:
        own = self.vectors[rows]
        low, high = own.min(0), own.max(0)
        at = len(self.nodes)
        self.nodes.append((low, high, -1, -1, rows))
        if len(rows) > LEAF_ROWS and (high > low).any():
            by = np.argsort(own[:, (high - low).argmax()], kind="stable")
            left, right = (self._add(np.sort(rows[part])) for part in np.array_split(by, 2))
            self.nodes[at] = (low, high, left, right, None)
        return at

    def _bound(self, query: np.ndarray, node: int) -> int:
        low, high = self.nodes[node][:2]
        return int(np.maximum(query * low, query * high).sum())

    def search(self, query: np.ndarray, k: int, floor: int | None, without: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors but ``without``; those below ``floor`` may be left out."""
        ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        heap = [(-self._bound(query, 0), 0)]
        while heap:
            bound, node = heapq.heappop(heap)
            if floor is not None and -bound < floor:
                break
            _, _, left, right, rows = self.nodes[node]
            if rows is None:
                for child in (left, right):
                    heapq.heappush(heap, (-self._bound(query, child), child))
                continue
            rows = rows[self.ids[rows] != without]
            ids = np.append(ids, self.ids[rows])
            scores = np.append(scores, self.vectors[rows] @ query)
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            if len(scores) == k:
                floor = int(scores[-1]) if floor is None else max(floor, int(scores[-1]))
        return ids, scores


def _stack(column: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = column.combine_chunks()
    flat, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
    if (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(sizes), width), flat.dtype)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches):
            cell = table.column("cell").to_numpy()
            cuts = np.flatnonzero(np.diff(cell)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(cell)]):
                part = table.slice(start, end - start).sort_by("vec_id")
                width = int(max(part.column("vector").combine_chunks().value_lengths().to_pylist()))
                vectors, ids = _stack(part.column("vector"), width), part.column("vec_id").to_numpy()
                asks = part.column("asks").to_numpy(zero_copy_only=False)
                if asks.all() or not asks.any():
                    continue
                tree = Tree(ids[~asks], vectors[~asks])
                floors = part.column("floor").to_pylist()
                for i in np.flatnonzero(asks):
                    near, scores = tree.search(vectors[i], k, floors[i], ids[i])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(near), ids[i])), pa.array(near), pa.array(scores)], ["query_id", "vec_id", "score"]
                    )

    return run


def top_products(base: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` highest inner products.

    Both tables have ``vec_id`` and ``vector``, an array of longs; a vector
    never matches its own id, ties go to the smaller id, and shorter vectors
    count as padded with zeros.  Rows without vector are left out; with fewer
    than ``k`` others a query gets them all.  Queries and rows meet in blocks,
    so no task holds more than one shard and one block of queries.
    """
    ship_package(base.sparkSession)
    base, queries = (cut(d.select("vec_id", "vector").filter("vec_id is not null and size(vector) > 0")) for d in (base, queries))
    shards, blocks = (max(1, -(-d.count() // size)) for d, size in ((base, SHARD_ROWS), (queries, QUERY_ROWS)))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))

    def meet(asked: DataFrame, low: int, high: int) -> DataFrame:
        """The queries' best in each shard from ``low`` to ``high``."""
        nothing = F.lit(None).cast("long").alias("floor")
        rows = base.withColumn("shard", shard).filter(F.col("shard").between(low, high))
        rows = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        asks = asked.withColumn("block", block).withColumn("shard", F.explode(F.sequence(F.lit(low), F.lit(high))))
        cell = (F.col("shard") * blocks + F.col("block")).cast("long").alias("cell")
        met = rows.select(cell, "vec_id", "vector", F.lit(False).alias("asks"), nothing).unionByName(
            asks.select(cell, "vec_id", "vector", F.lit(True).alias("asks"), "floor")
        )
        return met.repartition("cell").sortWithinPartitions("cell").mapInArrow(_search(k), "query_id long, vec_id long, score long")

    first = cut(meet(queries.withColumn("floor", F.lit(None).cast("long")), 0, 0))
    kth = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
    asked = queries.join(kth.withColumnRenamed("query_id", "vec_id"), "vec_id", "left")
    found = first
    if shards > 1:
        found = first.unionByName(meet(asked, 1, shards - 1))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
