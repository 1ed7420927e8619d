"""Exact nearest vectors by integer inner product, with sorted lists per dimension and an early stop.

Vectors are rounded down to whole steps of ``1 / scale``, so scores are integers and
the same on every machine. They are dealt by the hash of their id into shards. Each
shard sorts its vectors once per dimension and reads these lists from both ends in
step, for a whole block of queries. Every vector met in any list is scored in full.
What no list has shown yet lies, in every dimension, between the values where reading
stands; this bounds its score, and a query stops once that bound is below its k-th
result. The best of each shard then meet in Spark.

Lists help where some dimensions carry much of a score. On vectors without such
dimensions a query reads its whole shard, which costs one matrix product.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_VECTORS, QUERY_BLOCK = 16_384, 4_096
# Vectors scored between two looks at the bound.
STEP = 1_024
_LARGEST = 2**63 - 1


def _steps(table: pa.Table, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their vectors in whole steps; of vectors with one id the smallest stays."""
    table = table.combine_chunks()
    ids = table["id"].to_numpy()
    values = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    vectors = np.floor(values * scale).reshape(len(ids), -1)
    order = np.argsort(ids, kind="stable")
    if len(ids) and (np.diff(ids[order]) == 0).any():
        order = np.lexsort([*vectors.T[::-1], ids])
    first = np.diff(ids[order], prepend=ids[order[:1]] - 1) != 0
    return ids[order][first], vectors[order][first]


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` and ``b`` as exact integers, cut off at the ends of 64 bits."""
    largest = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    if largest < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(a) @ whole(b).T, -_LARGEST, _LARGEST).astype(np.int64)


class SortedLists:
    """One shard's vectors, in the order in which reading all sorted lists from both ends meets them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        ascending = np.sort(vectors, axis=0)
        place = np.empty(vectors.shape, np.int64)
        np.put_along_axis(place, np.argsort(vectors, axis=0, kind="stable"), np.arange(len(ids))[:, None], axis=0)
        depth = np.minimum(place, len(ids) - 1 - place).min(axis=1, initial=len(ids))
        order = np.argsort(depth, kind="stable")
        self.ids, self.vectors, self.depth = ids[order], vectors[order], depth[order]
        self.low, self.high = ascending, ascending[::-1]

    def bound(self, queries: np.ndarray, read: int) -> np.ndarray:
        """The most that any vector after the first ``read`` can score with each query."""
        at = self.depth[read]
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        return _products(np.hstack([up, down]), np.hstack([self.high[at], self.low[at]])[None])[:, 0]

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """Query row, vector id and score of each query's ``k`` best, and the number of scores computed.

        Ties go to the smaller id; a query never finds its own id.
        """
        row, found, score = (np.zeros(0, np.int64) for _ in range(3))
        active, least, scored = np.arange(len(queries)), np.full(len(queries), -_LARGEST - 1), 0
        for read in range(0, len(self.ids), STEP):
            if read:
                active = active[self.bound(queries[active], read) >= least[active]]
            if not len(active):
                break
            ids = self.ids[read : read + STEP]
            scores = _products(queries[active], self.vectors[read : read + STEP])
            scores[query_ids[active][:, None] == ids] = -_LARGEST - 1
            scored += scores.size
            if len(ids) > k:
                least[active] = np.maximum(least[active], np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k])
            new_row, column = np.nonzero((scores >= least[active][:, None]) & (scores > -_LARGEST - 1))
            row = np.concatenate([row, active[new_row]])
            found = np.concatenate([found, ids[column]])
            score = np.concatenate([score, scores[new_row, column]])
            order = np.lexsort([found, -score, row])
            row, found, score = row[order], found[order], score[order]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            full = place == k - 1
            least[row[full]] = score[full]
            row, found, score = (x[place < k] for x in (row, found, score))
        return row, found, score, scored


def _searcher(k: int, scale: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        query_ids, query_vectors = _steps(queries, scale)
        row, found, score = (np.zeros(0, np.int64) for _ in range(3))
        if len(query_ids) and vectors.num_rows:
            row, found, score, _ = SortedLists(*_steps(vectors, scale)).best(query_ids, query_vectors, k)
        return pa.table({"query_id": pa.array(query_ids[row], pa.int64()), "vec_id": pa.array(found, pa.int64()), "score": pa.array(score, pa.int64())})

    return search


def usable_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id`` and ``vector`` of the rows that have an id and a vector of finite numbers."""
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.select(F.col(f"`{key}`").cast("bigint").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    return rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & finite)


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each query's ``k`` vectors with the largest integer inner product, leaving out its own id.

    A component x counts as floor(``scale`` * x). Returns query_id, rank (from 1), vec_id and score;
    ties go to the smaller vec_id, and a query with fewer than ``k`` others gets them all. Null and
    empty vectors, and those with null or non-finite components, take no part, nor do rows
    without id. Only vectors of equal length are compared. Rows that repeat an id are one vector,
    the smallest if they differ. Scores beyond 64 bits are cut off there.
    """
    vectors, queries = usable_vectors(vectors, key, vector), usable_vectors(queries, key, vector)
    n_shards, n_blocks = 1 + vectors.count() // SHARD_VECTORS, 1 + queries.count() // QUERY_BLOCK
    length = F.size("vector").alias("length")
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    task = ["length", "shard", "block"]
    shards = vectors.select("id", "vector", length, dealt(n_shards).alias("shard"), every(n_blocks).alias("block"))
    blocks = queries.select("id", "vector", length, every(n_shards).alias("shard"), dealt(n_blocks).alias("block"))
    best = shards.groupBy(*task).cogroup(blocks.groupBy(*task)).applyInArrow(_searcher(k, scale), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
