"""Similar titles and rating outliers: small cases with known answers, and agreement with reference SQL."""

from __future__ import annotations

import os
import random
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from revscope.operators import outliers, titles
from revscope.plans import review_queries, review_sql
from tests.helpers import assert_matches_sql, assert_same, duck


def test_groups_are_chains_of_similar_titles(spark):
    rows = [
        ("p3", "Red Lamp with two large bulbs"), ("p1", "lamp, RED: large bulbs with two!"), ("p2", "Red lamp with two large bulbs (new)"),
        ("p2", "Red lamp with two large bulbs (new) boxed edition"), ("p4", "red lamp with two large bulbs new boxed"), ("p5", "Red lamp"),
        ("p6", "Été ½ 7"), ("p7", "7 ÉTÉ"), ("p8", "--"), ("p9", None), (None, "Red lamp"), ("p10", "one two three four five"), ("p10", "one two three four"),
    ]
    got = titles.similar_titles(spark.createDataFrame(rows * 2, "product_parent string, product_title string")).orderBy("product_parent").collect()
    assert [tuple(r)[:3] for r in got] == [(p, "p1", 4) for p in ("p1", "p2", "p3", "p4")] + [(p, "p6", 2) for p in ("p6", "p7")]
    assert [round(r.best_similarity, 4) for r in got] == [1.0, 0.8889, 1.0, 0.8889, 1.0, 1.0]
    assert titles.similar_titles(spark.createDataFrame([], "product_parent string, product_title string")).count() == 0


def test_random_titles_match_reference_sql(spark, scratch):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(14)]
    rows = [(f"p{rng.randrange(150):03}", " ".join(rng.sample(words, rng.choice([1, 4, 5, 9, 10, 11])))) for _ in range(260)]
    spark.createDataFrame(rows, "product_parent string, product_title string").coalesce(1).write.parquet(f"{scratch}/parts")
    part = next(name for name in os.listdir(f"{scratch}/parts") if name.endswith(".parquet"))
    os.rename(f"{scratch}/parts/{part}", f"{scratch}/reviews.parquet")
    got = review_queries.similar_product_titles(spark, scratch)
    assert got.count() > 20
    assert_matches_sql(got, scratch, review_sql.SIMILAR_PRODUCT_TITLES_SQL)


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_outliers_are_the_significant_differences(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    groups = duck(data_dir, review_sql.RATING_CUBE_DIFFERENCES_SQL)
    limit = NormalDist().inv_cdf(1 - 0.01 / 2 / groups.n_tested[0])
    assert_same(review_queries.rating_cube_outliers(spark, data_dir).toPandas(), groups[groups.z.abs() >= limit].drop(columns="n_tested"))


def test_groups_without_spread_or_rest(spark):
    rows = [("a", 1, 5)] * 40 + [("b", 1, 1)] * 40 + [("c", None, 1)]
    df = spark.createDataFrame(rows, "x string, y int, star_rating int")
    assert outliers.rating_outliers(df, ["x", "y"]).count() == 0
    more = df.unionByName(spark.createDataFrame([("a", 1, 4)] * 5, df.schema))
    assert {(r.x, r.y) for r in outliers.rating_outliers(more, ["x", "y"]).collect()} == {("a", None), ("b", None), ("a", 1), ("b", 1)}
    assert outliers.rating_outliers(df.where(F.lit(False)), ["x", "y"]).count() == 0
