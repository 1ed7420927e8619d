"""Nearest vectors: recall against all pairs, exact scores and order, odd vectors."""

from __future__ import annotations

import numpy as np
import pytest

from revscope.llm import corpus_jobs, vector_search


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recall_and_order(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = vector_search.usable_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding").collect()
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.vector for r in rows])
    got = {}
    for r in corpus_jobs.embedding_neighbours(spark, data_dir).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(got) == sorted(i for i in ids if i % 20 == 0)
    hits = 0
    for query, found in got.items():
        scores = vectors @ vectors[ids == query][0]
        others = np.flatnonzero(ids != query)
        true = sorted(others, key=lambda i: (-scores[i], ids[i]))[:20]
        hits += len({ids[i] for i in true} & {i for i, _ in found})
        assert len(found) == 20 and found == sorted(found, key=lambda f: (-f[1], f[0]))
        assert all(abs(scores[ids == i][0] - s) < 1e-12 for i, s in found)
    assert hits / 20 / len(got) >= 0.9


def test_one_vector_many_times_and_split_cells(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "TASK_VECTORS", 50)
    monkeypatch.setattr(vector_search, "TASK_QUERIES", 3)
    rows = [(i, [1.0, 2.0, 3.0, 0.1]) for i in range(300)] + [(1000, [2.0, 4.0, 6.0, 0.2]), (1001, [-1.0, 0.0, 0.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.nearest_vectors(vectors, vectors.where("vec_id in (0, 5, 7, 8, 9, 1000, 1001)"), 4).orderBy("query_id", "rank").collect()
    of = lambda q: [r.vec_id for r in got if r.query_id == q]
    assert of(5) == [1000, 0, 1, 2] and of(0) == [1000, 1, 2, 3] and of(1000) == [0, 1, 2, 3] and len(of(1001)) == 4


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [None, 1.0]), (8, []), (9, [1.0, 1.0, 1.0]), (None, [1.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id int, embedding array<float>")
    assert [tuple(r) for r in vector_search.nearest_vectors(vectors, vectors).collect()] == [(1, 1, 2, 0.5), (2, 1, 1, 0.5)]
    assert vector_search.nearest_vectors(vectors.limit(0), vectors).count() == 0
