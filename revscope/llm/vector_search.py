"""Nearest vectors by largest inner product, through an inverted multi-index.

Each vector is cut into halves, and each half has its own centroids. A pair of
centroids names a cell; with K per half there are K * K cells for the price of 2 K
comparisons. A query visits cells in order of the summed products of its halves
with the centroids, taken from a heap, until they hold a set share of all vectors.
Vectors in visited cells are scored exactly.

How large a share is needed depends on how clustered the vectors are. It is
measured on the training sample, by comparison with all of the sample.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revscope.llm.word_hashes import mix

# Vectors that centroids and the visited share are fitted on.
TRAINING_VECTORS = 8192
CELL_VECTORS, MAX_CENTROIDS = 200, 256
# Vectors and queries that one task compares.
TASK_VECTORS, TASK_QUERIES = 16_384, 16_384
MIN_RECALL = 0.95


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def _centroids(vectors: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    centres = vectors[rng.choice(len(vectors), k, replace=False)]
    for _ in range(rounds):
        nearest = _nearest(vectors, centres)
        total, size = np.zeros_like(centres), np.bincount(nearest, minlength=k)
        np.add.at(total, nearest, vectors)
        centres = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], vectors[rng.integers(len(vectors), size=k)])
    return centres


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (vectors @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)


@dataclass
class MultiIndex:
    """Centroids of both halves, vectors per cell, and the share of all vectors that a query visits."""

    first: np.ndarray
    second: np.ndarray
    sizes: np.ndarray
    share: float = 1.0

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        half = self.first.shape[1]
        return _nearest(vectors[:, :half], self.first) * len(self.second) + _nearest(vectors[:, half:], self.second)

    def visit(self, query: np.ndarray, wanted: float) -> Iterator[int]:
        """Cells from the best centroid pair on, until they hold ``wanted`` vectors."""
        half = self.first.shape[1]
        a, b = self.first @ query[:half], self.second @ query[half:]
        by_a, by_b = np.argsort(-a), np.argsort(-b)
        a, b = a[by_a].tolist(), b[by_b].tolist()
        heap, seen = [(-a[0] - b[0], 0, 0)], 0
        while heap and seen < wanted:
            _, i, j = heapq.heappop(heap)
            cell = int(by_a[i]) * len(b) + int(by_b[j])
            seen += self.sizes[cell]
            yield cell
            # Each pair is pushed once: along the first row to the right, from there down.
            if i + 1 < len(a):
                heapq.heappush(heap, (-a[i + 1] - b[j], i + 1, j))
            if i == 0 and j + 1 < len(b):
                heapq.heappush(heap, (-a[0] - b[j + 1], 0, j + 1))


def train_index(sample: np.ndarray, n_vectors: int, neighbours: int, min_recall: float = MIN_RECALL) -> MultiIndex:
    """Fit centroids on ``sample`` and find the share of vectors to visit for ``min_recall``."""
    rng = np.random.default_rng(0)
    k = int(np.clip((n_vectors / CELL_VECTORS) ** 0.5, 1, min(MAX_CENTROIDS, len(sample))))
    half = sample.shape[1] // 2
    index = MultiIndex(_centroids(sample[:, :half], k, rng), _centroids(sample[:, half:], k, rng), np.zeros(k * k, np.int64))
    cells = index.cells(sample)
    index.sizes = np.bincount(cells, minlength=k * k)
    needed = []
    for i in rng.choice(len(sample), min(256, len(sample)), replace=False):
        scores = sample @ sample[i]
        scores[i] = -np.inf
        nearest = np.argsort(-scores)[: min(neighbours, len(sample) - 1)]
        order = np.fromiter(index.visit(sample[i], np.inf), np.int64)
        seen = np.empty(k * k)
        seen[order] = np.cumsum(index.sizes[order])
        needed.extend(seen[cells[nearest]] / len(sample))
    index.share = float(np.quantile(needed, min_recall)) if needed else 1.0
    return index


def usable_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Id and vector in double precision, without null ids and without null, zero or non-finite vectors."""
    rows = vectors.select(F.col(key).cast("bigint").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return rows.where(F.col("vec_id").isNotNull() & (F.size("vector") > 1) & finite & F.exists("vector", lambda x: x != 0))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest scores of each row, ties to the smaller id."""
    order = np.lexsort([ids, -scores], axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _compare(neighbours: int):
    def compare(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        schema = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        if not queries.num_rows or not vectors.num_rows:
            return pa.table({name: pa.array([], kind) for name, kind in schema.items()})
        vectors = vectors.sort_by([("cell", "ascending"), ("vec_id", "ascending")])
        ids, cell, values = vectors["vec_id"].to_numpy(), vectors["cell"].to_numpy(), _matrix(vectors["vector"])
        query_ids, asked = queries["query_id"].to_numpy(), _matrix(queries["vector"])
        visits = defaultdict(list)
        for row, cells in enumerate(queries["cells"].to_pylist()):
            for c in cells:
                visits[c].append(row)
        best = np.full((len(query_ids), neighbours), -np.inf)
        best_ids = np.full(best.shape, np.iinfo(np.int64).max)
        for low, high in zip(*(lambda s: (s, np.append(s[1:], len(cell))))(np.flatnonzero(np.diff(cell, prepend=-1)))):
            rows = np.array(visits.get(int(cell[low]), []), np.int64)
            for part in np.array_split(rows, -(-len(rows) * int(high - low) // 2_000_000)) if len(rows) else []:
                # einsum adds in the same order for every pair, so equal vectors have equal scores.
                scores = np.einsum("qd,vd->qv", asked[part], values[low:high])
                own = query_ids[part][:, None] == ids[low:high]
                scores[own] = -np.inf
                # The first ``neighbours`` of a cell suffice; a stable order leaves ties by id.
                if high - low > neighbours:
                    top = np.argsort(-scores, axis=1, kind="stable")[:, :neighbours]
                    scores, new_ids = np.take_along_axis(scores, top, 1), ids[low:high][top]
                else:
                    new_ids = np.broadcast_to(ids[low:high], scores.shape)
                best[part], best_ids[part] = _best(np.hstack([best[part], scores]), np.hstack([best_ids[part], new_ids]), neighbours)
        found = best > -np.inf
        return pa.table({"query_id": np.repeat(query_ids, found.sum(axis=1)), "vec_id": best_ids[found], "score": best[found]})

    return compare


def nearest_vectors(vectors: DataFrame, queries: DataFrame, neighbours: int = 20, key: str = "vec_id", vector: str = "embedding", min_recall: float = MIN_RECALL) -> DataFrame:
    """For each row of ``queries`` its nearest rows of ``vectors``: query_id, rank (from 1), vec_id and score.

    Nearness is the largest inner product, in double precision; ties go to the smaller id. A row
    is not its own neighbour. Vectors that are null, zero or hold null or non-finite numbers take
    no part, nor do those of another length than most. Ids are integers.
    """
    spark = vectors.sparkSession
    vectors, queries = usable_vectors(vectors, key, vector), usable_vectors(queries, key, vector)
    lengths = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    kinds = "query_id bigint, vec_id bigint, score double"
    if lengths is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    length, n_vectors = lengths
    vectors, queries = (df.where(F.size("vector") == length) for df in (vectors, queries))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRAINING_VECTORS).toArrow()
    index = train_index(_matrix(sample["vector"]), n_vectors, neighbours, min_recall)
    n_tasks = 1 + n_vectors // TASK_VECTORS
    n_query_blocks = 1 + queries.count() // TASK_QUERIES

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = index.cells(_matrix(batch.column("vector"))) if batch.num_rows else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.int64())], ["vec_id", "vector", "cell"])

    placed = vectors.mapInArrow(place, "vec_id bigint, vector array<double>, cell bigint")
    sizes = np.zeros(len(index.sizes), np.int64)
    for row in placed.groupBy("cell").count().collect():
        sizes[row.cell] = row["count"]
    index.sizes = sizes
    # A cell of many vectors is dealt to several tasks; the others have one each.
    parts = -(-np.maximum(sizes, 1) // TASK_VECTORS)
    task_of = lambda cell, part: (cell * 7919 + part) % n_tasks
    wanted = max(index.share * n_vectors, 10 * neighbours)

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, tasks, cells = [], [], []
            for row, query in enumerate(_matrix(batch.column("vector"))):
                by_task = defaultdict(list)
                for cell in index.visit(query, wanted):
                    for task in {int(task_of(cell, part)) for part in range(parts[cell])}:
                        by_task[task].append(cell)
                rows += [row] * len(by_task)
                tasks += by_task.keys()
                cells += by_task.values()
            chosen = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*chosen.columns, pa.array(tasks, pa.int64()), pa.array(cells, pa.list_(pa.int64()))], ["query_id", "vector", "task", "cells"])

    asked = queries.mapInArrow(plan, "query_id bigint, vector array<double>, task bigint, cells array<bigint>")
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(n_query_blocks)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in place(batches):
            cells = batch.column("cell").to_numpy()
            part = mix(batch.column("vec_id").to_numpy().view(np.uint64)) % parts[cells].astype(np.uint64)
            tasks = pa.array(task_of(cells, part.astype(np.int64)))
            yield pa.RecordBatch.from_arrays([*batch.columns, tasks], ["vec_id", "vector", "cell", "task"])

    held = vectors.mapInArrow(deal, "vec_id bigint, vector array<double>, cell bigint, task bigint")
    held = held.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_query_blocks - 1).cast("bigint"))))
    found = asked.groupBy("task", "block").cogroup(held.groupBy("task", "block")).applyInArrow(_compare(neighbours), kinds)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
