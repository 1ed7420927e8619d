"""Exact top-k search: results against all pairs, an early stop, ties and odd vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from revscope.llm import corpus_jobs, exact_search


def all_pairs(rows, queries, k, scale=256):
    """Best k of all other vectors for each query, by Python integers."""
    steps = {i: [math.floor(scale * x) for x in v] for i, v in rows}
    out = []
    for q in queries:
        scores = [(-sum(a * b for a, b in zip(steps[q], v)), i) for i, v in steps.items() if i != q and len(v) == len(steps[q])]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_all_pairs(spark, data_root, folder):
    table = exact_search.usable_vectors(spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet")).collect()
    rows = {r.id: r.vector for r in table}
    got = corpus_jobs.exact_embedding_matches(spark, f"{data_root}/{folder}").orderBy("query_id", "rank")
    assert [tuple(r) for r in got.collect()] == all_pairs(rows.items(), sorted(i for i in rows if i % 50 == 0), 5)


def test_many_shards_blocks_and_ties(spark, monkeypatch):
    for name, size in {"SHARD_VECTORS": 60, "QUERY_BLOCK": 7, "STEP": 8}.items():
        monkeypatch.setattr(exact_search, name, size)
    random = np.random.default_rng(5)
    # Whole numbers in few dimensions give many equal scores; a third of the rows hold one vector.
    rows = [(i, [float(x) for x in (random.integers(-2, 3, 4) if i % 3 else (1, 0, 2, 0))]) for i in range(400)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = exact_search.exact_top_k(vectors, vectors.where("vec_id < 40"), k=6, scale=1).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == all_pairs(rows, range(40), 6, 1)


def test_stops_early_where_few_dimensions_decide():
    random = np.random.default_rng(6)
    vectors = np.floor(random.exponential(1, (20_000, 6)) ** 3 * [1000, 100, 1, 1, 1, 1])
    lists, queries = exact_search.SortedLists(np.arange(20_000), vectors), np.ones((3, 6))
    row, found, score, scored = lists.best(np.array([-1, -2, -3]), queries, 5)
    best = np.argsort(-vectors.sum(axis=1), kind="stable")[:5]
    assert found.tolist() == best.tolist() * 3 and scored <= 3 * 20_000 / 4


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [0.5, 0.5]), (2, [0.5, 0.5]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [None, 1.0]), (8, []), (9, [1.0, 1.0, 1.0]), (None, [1.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id int, embedding array<float>").selectExpr("*", "1 as id", "2 as vector", "3 as shard")
    got = exact_search.exact_top_k(vectors, vectors.where("vec_id != 4"), k=5).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [(1, 1, 2, 32768), (1, 2, 4, 0), (2, 1, 1, 32768), (2, 2, 4, 0)]
    assert exact_search.exact_top_k(vectors.limit(0), vectors).count() == 0


def test_scores_beyond_double_precision(spark):
    rows = [(1, [2.0**30, 1.0]), (2, [2.0**30, 3.0]), (3, [2.0**30, 5.0]), (4, [1e300, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = exact_search.exact_top_k(vectors, vectors.where("vec_id = 1"), scale=1).collect()
    assert [(r.vec_id, r.score) for r in got] == [(4, 2**63 - 1), (3, 2**60 + 5), (2, 2**60 + 3)]
