"""Approximate and statistical jobs checked against exact brute-force answers and held-out accuracy."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from revscope.operators import estimates, modeling
from revscope.plans import estimate_queries, keyword_queries, ranking_queries
from tests.helpers import duck


def test_distinct_reviewers_within_five_percent(spark, sf001_dir):
    got = estimate_queries.approx_distinct_reviewers_per_category(spark, sf001_dir).toPandas().set_index("product_category")
    exact = duck(
        sf001_dir,
        """SELECT product_category, count(*) AS n_rows, count(DISTINCT customer_id) AS d FROM reviews
           WHERE product_category IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1""",
    ).set_index("product_category")
    assert (got.n_rows == exact.loc[got.index, "n_rows"]).all()
    assert ((got.approx_reviewers - exact.loc[got.index, "d"]).abs() <= 0.05 * exact.loc[got.index, "d"]).all()


def test_body_length_quantiles_are_valid_ranks(spark, sf001_dir):
    got = estimate_queries.approx_body_length_quantiles(spark, sf001_dir).toPandas()
    bodies = spark.read.parquet(f"{sf001_dir}/reviews.parquet").where(
        "product_category IS NOT NULL AND review_body IS NOT NULL"
    ).select("product_category", F.length("review_body").alias("n")).toPandas()
    for row in got.itertuples():
        lengths = bodies[bodies.product_category == row.product_category].n
        assert row.n_bodies == len(lengths)
        for q, p in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert p in set(lengths)
            assert (lengths <= p).sum() >= (q - 0.01) * len(lengths)
            assert (lengths >= p).sum() >= (1 - q - 0.01) * len(lengths)


def test_heavy_hitters_against_exact_counts(spark, sf001_dir):
    got = estimate_queries.approx_frequent_terms(spark, sf001_dir).toPandas().set_index("term").est_count
    lexicon, stops = keyword_queries.language_tables(spark, sf001_dir)
    exact = (
        estimates.term_rows(spark.read.parquet(f"{sf001_dir}/reviews.parquet"), lexicon, stops)
        .groupBy("term").count().toPandas().set_index("term")["count"]
    )
    total = exact.sum()
    assert set(exact[exact >= 0.001 * total].index) <= set(got.index)
    assert not set(exact[exact < 0.0005 * total].index) & set(got.index)
    assert ((got - exact.loc[got.index]).abs() <= 0.0005 * total).all()


def test_sketch_bounds_with_more_terms_than_counters(spark):
    # Made-up term stream: ten frequent terms among 60,000 rare ones.
    terms = [f"t{t}" for t in range(10) for _ in range(1000 * (t + 1))] + [f"rare{i}" for i in range(60_000)]
    df = spark.createDataFrame(pd.DataFrame({"term": terms})).repartition(5)
    got = estimates.heavy_hitters(df, tracked=2048, share=0.02).toPandas().set_index("term").est_count
    exact = pd.Series(terms).value_counts()
    assert set(exact[exact >= 0.02 * len(terms)].index) <= set(got.index)
    assert (got - exact.loc[got.index]).between(0, 3.5 / 2048 * len(terms)).all()


def test_rating_model_beats_the_median_guess(spark, sf001_dir):
    reviews = spark.read.parquet(f"{sf001_dir}/reviews.parquet")
    predictions = estimate_queries.rating_from_text_model(spark, sf001_dir)
    labelled = reviews.where(
        "review_id IS NOT NULL AND review_body IS NOT NULL AND review_date IS NOT NULL AND star_rating BETWEEN 1 AND 5"
    )
    train = labelled.where("review_date < DATE'2015-01-01'").toPandas()
    test = labelled.where("review_date >= DATE'2015-01-01'").select("review_id", "star_rating")
    scored = test.join(predictions, "review_id").toPandas()
    assert len(scored) == test.count()
    assert predictions.count() == predictions.select("review_id").distinct().count()
    median = train.star_rating.median()
    model_mae = (scored.predicted_rating - scored.star_rating).abs().mean()
    baseline_mae = (median - scored.star_rating).abs().mean()
    assert model_mae < baseline_mae


def test_bootstrap_and_sample_shapes(spark, sf001_dir):
    full = ranking_queries.top_products_global_prior(spark, sf001_dir).toPandas()
    stability = estimate_queries.winner_stability_bootstrap(spark, sf001_dir).toPandas()
    assert sorted(stability.product_category) == sorted(full.product_category)
    assert ((stability.stability >= 0) & (stability.stability <= 1)).all()
    sample = estimate_queries.sampled_category_leaders(spark, sf001_dir).toPandas()
    assert set(sample.product_category) <= set(full.product_category)


def reviews_of(spark, products):
    """Made-up reviews: (parent, category, stars, count) each."""
    rows = [(f"c{i}", f"r{p}-{s}-{i}", "b", p, "t", c, s, "2014-01-01") for p, c, s, n in products for i in range(n)]
    columns = ["customer_id", "review_id", "product_id", "product_parent", "product_title", "product_category", "star_rating", "review_date"]
    return spark.createDataFrame(pd.DataFrame(rows, columns=columns)).withColumn("review_date", F.to_date("review_date"))


def test_bootstrap_of_a_clear_and_an_even_race(spark):
    reviews = reviews_of(spark, [("best", "A", 5, 900), ("worst", "A", 1, 900), ("x", "B", 5, 50), ("x", "B", 3, 50), ("y", "B", 5, 50), ("y", "B", 3, 50)])
    got = {r.product_category: r for r in estimates.winner_stability(reviews, rounds=40).collect()}
    assert got["A"].product_parent == "best" and got["A"].stability == 1
    assert 0.2 < got["B"].stability < 0.8


def test_predictions_ignore_the_ratings_they_predict(spark, odd_dir):
    reviews = spark.read.parquet(f"{odd_dir}/reviews.parquet").where("star_rating between 1 and 5 and review_body is not null")
    model = modeling.fit_rating_model(reviews.limit(300), max_iter=5)
    # Two deliveries received at the same time from the same file differ in text and rating.
    tied = reviews.where("review_id is not null").limit(40)
    other = tied.withColumn("review_body", F.concat(F.lit("awful "), "review_body")).withColumn("star_rating", 6 - F.col("star_rating"))
    both = tied.unionByName(other)
    turned = both.withColumn("star_rating", 6 - F.col("star_rating"))
    predict = lambda df: sorted(map(tuple, modeling.predict_ratings(model, df).collect()))
    assert predict(both) == predict(turned)


def test_prior_fit_recovers_a_known_strength(spark):
    # Made-up ratings: product means spread with variance 0.25 and ratings noisy with variance 1,
    # so the fitted strength should be near 1 / 0.25 = 4.
    import numpy as np

    rng = np.random.default_rng(5)
    rows = []
    for p in range(400):
        mu = 3.0 + rng.normal(0, 0.5)
        for r in range(40):
            rows.append(("c", f"r{p}-{r}", "b", str(p), "t", "Cat", float(mu + rng.normal(0, 1.0)), "2014-01-01"))
    pdf = pd.DataFrame(rows, columns=["customer_id", "review_id", "product_id", "product_parent", "product_title",
                                      "product_category", "star_rating", "review_date"])
    df = spark.createDataFrame(pdf).withColumn("review_date", F.to_date("review_date"))
    fit = estimates.fit_prior_strength(df).where("product_category IS NULL").first()
    assert math.isclose(fit.fitted_strength, 4.0, rel_tol=0.35)


def test_fitting_reads_the_reviews_once(spark, sf001_dir):
    reviews = modeling.labelled_reviews(spark.read.parquet(f"{sf001_dir}/reviews.parquet")).select("review_headline", "review_body", "star_rating")
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    modeling.fit_rating_model(reviews.mapInArrow(count_rows, reviews.schema), max_iter=2)
    assert n_read.value == reviews.count()
