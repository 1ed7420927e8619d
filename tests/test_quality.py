"""Cleaning and report jobs against reference SQL, and the upsert law of the keyed review table."""

from __future__ import annotations

import pytest

from revscope.operators.quality import merge_latest
from revscope.plans import review_queries, review_sql
from tests.helpers import assert_matches_sql, assert_same

NAMES = [
    "complete_reviews", "ranking_ready_reviews", "review_validation_summary", "repeated_review_ids",
    "deduplicated_reviews", "latest_review_versions", "category_rating_profile", "parent_title_variants",
    "category_label_mismatch", "rating_trend_by_month", "late_review_report", "product_listing_rollup",
    "reviewer_burst_report", "rating_at_writing_time",
]


@pytest.mark.parametrize("name", NAMES)
def test_review_jobs_match_reference_sql(spark, odd_dir, name):
    sql = getattr(review_sql, name.upper() + "_SQL")
    assert_matches_sql(getattr(review_queries, name)(spark, odd_dir), odd_dir, sql)


def test_upsert_is_idempotent_and_order_free(spark, odd_dir, scratch):
    reviews = spark.read.parquet(f"{odd_dir}/reviews.parquet")
    once = review_queries.latest_review_versions(spark, odd_dir, output=f"{scratch}/v1")
    twice = review_queries.latest_review_versions(spark, odd_dir, table=f"{scratch}/v1", output=f"{scratch}/v2")
    assert_same(twice.toPandas(), once.toPandas())
    first, second = reviews.randomSplit([0.5, 0.5], seed=3)
    in_batches = merge_latest(merge_latest(None, second), first)
    assert_same(in_batches.toPandas(), once.toPandas())


def test_deduplicated_rows_are_distinct_and_cover_the_input(spark, odd_dir):
    reviews = spark.read.parquet(f"{odd_dir}/reviews.parquet")
    dedup = review_queries.deduplicated_reviews(spark, odd_dir)
    assert dedup.count() == dedup.distinct().count()
    assert reviews.exceptAll(dedup.join(reviews.limit(0), on=reviews.columns, how="left")).distinct().subtract(dedup).count() == 0
