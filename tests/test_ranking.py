"""Bayesian-average rankings: small exact cases and agreement with reference SQL."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from revscope.operators import ranking
from revscope.operators.ranking import drop_incomplete
from revscope.plans import ranking_queries, ranking_sql
from revscope.sources.schema import REVIEW_SCHEMA
from tests.helpers import assert_matches_sql

# Products of the small ranking case: category, parent, title, [(stars, count), ...].
CASE = [
    ("Books", "b1", "Long Seller", [(5, 400), (4, 600)]),
    ("Books", "b2", "Niche", [(5, 3)]),
    ("Mobile", "m1", "Speaker", [(5, 50)]),
    ("Mobile", "m2", "Charger", [(5, 300), (4, 300)]),
    ("Mobile", "m3", "Cable", [(1, 50)]),
    ("Pets", "p1", "Tag", [(5, 10)]),
    ("Pets", "p2", "Leash", [(5, 10)]),
    ("Shoes", "s1", "Boot", [(3, 3)]),
    ("Shoes", "s1", "Boot (old)", [(3, 2)]),
]


@pytest.fixture(scope="module")
def case_reviews(spark):
    rows = []
    n = 0
    for category, parent, title, ratings in CASE:
        for stars, count in ratings:
            for _ in range(count):
                n += 1
                rows.append(
                    ("US", f"c{n}", f"R{n}", f"P{parent}", parent, title, category, stars, 0, 0, "N", "Y", "h", "b",
                     dt.date(2014, 1, 1), f"amazon_reviews_us_{category}_v1_00.tsv")
                )
    schema = REVIEW_SCHEMA.add("file_name", "string")
    return spark.createDataFrame(rows, schema)


def winners(df):
    return {(r.product_category, r.product_parent, r.product_title): round(r.bayes_rating, 6) for r in df.collect()}


def test_case_has_the_stated_size(case_reviews):
    assert case_reviews.count() == 1728


def test_global_prior_one_winner_per_category(case_reviews):
    got = winners(ranking.top_products(case_reviews))
    assert got == {
        ("Books", "b1", "Long Seller"): 4.392940,
        ("Mobile", "m1", "Speaker"): 4.486111,
        ("Pets", "p1", "Tag"): 4.388228,
        ("Shoes", "s1", "Boot (old)"): 4.344197,
    }


def test_floor_changes_the_winner_and_drops_categories(case_reviews):
    got = winners(ranking.top_products(case_reviews, min_average=4.5))
    assert got == {
        ("Books", "b2", "Niche"): 4.367132,
        ("Mobile", "m1", "Speaker"): 4.486111,
        ("Pets", "p1", "Tag"): 4.388228,
    }


def test_per_file_prior_keeps_ties(case_reviews):
    got = winners(ranking.top_products_per_file(case_reviews))
    assert got == {
        ("Books", "b2", "Niche"): 4.410635,
        ("Mobile", "m2", "Charger"): 4.446429,
        ("Pets", "p1", "Tag"): 5.0,
        ("Pets", "p2", "Leash"): 5.0,
    }


def test_score_lies_between_prior_and_average(case_reviews):
    scored = ranking.scored_global(case_reviews).toPandas()
    prior = 7530 / 1728
    lo = scored[["avg_rating"]].assign(p=prior).min(axis=1)
    hi = scored[["avg_rating"]].assign(p=prior).max(axis=1)
    assert ((scored.bayes_rating >= lo - 1e-12) & (scored.bayes_rating <= hi + 1e-12)).all()


def test_zero_strength_gives_raw_average(case_reviews):
    scored = ranking.scored_global(case_reviews, 0).toPandas()
    assert (abs(scored.bayes_rating - scored.avg_rating) < 1e-12).all()


def test_result_does_not_depend_on_partitioning(case_reviews):
    a = winners(ranking.top_products(case_reviews.repartition(1)))
    b = winners(ranking.top_products(case_reviews.repartition(7, "review_id")))
    assert a == b


def test_empty_input_gives_empty_typed_result(spark, case_reviews):
    empty = case_reviews.where(F.lit(False))
    out = ranking.top_products(empty)
    assert out.count() == 0
    assert out.columns == ["product_category", "product_parent", "product_title", "bayes_rating", "avg_rating", "n_ratings"]


def test_leaderboard_numbering_matches_row_number(spark, odd_dir):
    board = ranking_queries.category_leaderboard(spark, odd_dir)
    assert_matches_sql(board, odd_dir, ranking_sql.CATEGORY_LEADERBOARD_SQL)


QUERIES = [
    ("top_products_ties_global_prior", ranking_sql.TOP_PRODUCTS_TIES_GLOBAL_PRIOR_SQL),
    ("product_rating_stats", ranking_sql.PRODUCT_RATING_STATS_SQL),
    ("global_mean_rating", ranking_sql.GLOBAL_MEAN_RATING_SQL),
    ("file_mean_rating", ranking_sql.FILE_MEAN_RATING_SQL),
    ("best_score_per_file", ranking_sql.BEST_SCORE_PER_FILE_SQL),
    ("products_min_average", ranking_sql.PRODUCTS_MIN_AVERAGE_SQL),
    ("winners_by_prior_strength", ranking_sql.WINNERS_BY_PRIOR_STRENGTH_SQL),
    ("variant_disagreements", ranking_sql.VARIANT_DISAGREEMENTS_SQL),
    ("category_split_winners", ranking_sql.CATEGORY_SPLIT_WINNERS_SQL),
]


@pytest.mark.parametrize("name,sql", QUERIES)
def test_ranking_reports_match_reference_sql(spark, odd_dir, name, sql):
    assert_matches_sql(getattr(ranking_queries, name)(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize(
    "name,sql",
    [
        ("top_products_global_prior", ranking_sql.TOP_PRODUCTS_GLOBAL_PRIOR_SQL),
        ("top_products_min_average", ranking_sql.TOP_PRODUCTS_MIN_AVERAGE_SQL),
        ("top_products_file_prior", ranking_sql.TOP_PRODUCTS_FILE_PRIOR_SQL),
    ],
)
def test_published_winners_match_reference_sql_and_csv(spark, odd_dir, scratch, name, sql):
    out = f"{scratch}/winners.csv"
    result = getattr(ranking_queries, name)(spark, odd_dir, output=out)
    assert_matches_sql(result, odd_dir, sql)
    written = spark.read.option("header", "true").csv(out)
    assert written.columns == result.columns
    assert written.count() == result.count()
    assert len([f for f in __import__("os").listdir(out) if f.startswith("part-")]) == 1
    with pytest.raises(Exception):
        getattr(ranking_queries, name)(spark, odd_dir, output=out)
    getattr(ranking_queries, name)(spark, odd_dir, output=out, overwrite=True)


def test_strength_200_rows_equal_the_global_prior_ranking(spark, odd_dir):
    sweep = ranking_queries.winners_by_prior_strength(spark, odd_dir).where("prior_strength = 200").drop("prior_strength")
    assert_matches_sql(sweep, odd_dir, ranking_sql.TOP_PRODUCTS_GLOBAL_PRIOR_SQL)


def test_rankings_side_by_side_and_over_time(spark, odd_dir):
    full = ranking_queries.category_leaderboard(spark, odd_dir).toPandas()
    both = ranking_queries.verified_purchase_ranking(spark, odd_dir).toPandas()
    assert len(both) == len(full) and (both.n_verified <= both.n_ratings).all()
    for _, rows in both[both.n_verified > 0].groupby("product_category"):
        assert sorted(rows.verified_position) == list(range(1, len(rows) + 1))
    history = ranking_queries.category_winner_history(spark, odd_dir).orderBy("product_category", "review_year").collect()
    for before, row in zip([None, *history], history):
        same = before is not None and before.product_category == row.product_category
        changed = same and (before.product_parent, before.product_title) != (row.product_parent, row.product_title)
        assert row.new_leader == (changed if same else None)


def test_companions_against_author_sets(spark, odd_dir):
    rows = drop_incomplete(spark.read.parquet(f"{odd_dir}/reviews.parquet")).toPandas()
    authors = rows.groupby("product_parent").customer_id.agg(set)
    got = ranking_queries.winner_companion_products(spark, odd_dir).toPandas()
    assert len(got)
    for (_, parent), found in got.groupby(["product_category", "product_parent"]):
        own = authors[parent]
        ranked = sorted((-len(own & a) / len(own | a), -len(own & a), p) for p, a in authors.items() if p != parent and own & a)[:10]
        assert found.sort_values("position").companion_parent.tolist() == [p for *_, p in ranked]
