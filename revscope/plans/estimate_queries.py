"""Approximate, statistical and predictive jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revscope.operators import estimates, modeling
from revscope.plans.keyword_queries import language_tables
from revscope.sources.tables import read_table


def approx_distinct_reviewers_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, rows and an estimate of distinct authors (HyperLogLog++), for dashboards."""
    return estimates.distinct_reviewers(read_table(spark, data_dir, "reviews"))


def approx_body_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, approximate median, 90th and 99th percentile of review length."""
    return estimates.body_length_quantiles(read_table(spark, data_dir, "reviews"))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter terms of all review bodies with estimated counts (a frequent-item sketch)."""
    lexicon, stops = language_tables(spark, data_dir)
    return estimates.heavy_hitters(estimates.term_rows(read_table(spark, data_dir, "reviews"), lexicon, stops))


def sampled_category_leaders(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    """Category winners from a random sample of the reviews, as a quick preview."""
    return estimates.sampled_leaders(read_table(spark, data_dir, "reviews"), fraction)


def prior_strength_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empirical-Bayes prior strength fitted per category and overall."""
    return estimates.fit_prior_strength(read_table(spark, data_dir, "reviews"))


def winner_stability_bootstrap(spark: SparkSession, data_dir: str, rounds: int = 20) -> DataFrame:
    """Share of bootstrap rounds in which each category's winner stays the winner."""
    return estimates.winner_stability(read_table(spark, data_dir, "reviews"), rounds)


def rating_from_text_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star ratings predicted from text for reviews written from 2015 on, by a model trained on earlier ones."""
    return modeling.rating_predictions(read_table(spark, data_dir, "reviews"))
