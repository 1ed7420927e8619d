"""Descriptive reports over typed review rows.

All reports are grouped aggregations. Distinct counts are planned by Spark as
a grouping on (group, value) first, which is combined map-side, so a category
holding a third of all rows does not collect its distinct values in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.functions.labels import file_category

# Reviews received more than this many days after they were written count as late.
LATE_AFTER_DAYS = 30

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def category_rating_profile(reviews: DataFrame) -> DataFrame:
    """Per category: reviews, mean rating, counts per star, out-of-range ratings and distinct products."""
    rating = F.col("star_rating")
    rows = reviews.where(F.col("product_category").isNotNull() & rating.isNotNull())
    per_star = [F.count(F.when(rating == s, 1)).alias(f"n_{s}") for s in range(1, 6)]
    return rows.groupBy("product_category").agg(
        F.count("*").alias("n_reviews"),
        F.avg(rating).alias("mean_rating"),
        *per_star,
        F.count(F.when(~rating.between(1, 5), 1)).alias("n_other"),
        F.countDistinct("product_parent", "product_title").alias("n_products"),
    )


def parent_title_variants(reviews: DataFrame) -> DataFrame:
    """Product parents listed under at least two distinct titles."""
    rows = reviews.where(F.col("product_parent").isNotNull() & F.col("product_title").isNotNull())
    return (
        rows.groupBy("product_parent")
        .agg(
            F.countDistinct("product_title").alias("n_titles"),
            F.array_sort(F.collect_set("product_title")).alias("titles"),
            F.count("*").alias("n_reviews"),
            F.countDistinct("product_category").alias("n_categories"),
        )
        .where(F.col("n_titles") >= 2)
    )


def category_label_mismatch(reviews: DataFrame) -> DataFrame:
    """Per category-named file: rows whose category differs from the file name's (spaces read as underscores)."""
    label = file_category("file_name")
    rows = reviews.select("file_name", "product_category", label.alias("file_category")).where(
        F.col("file_category").isNotNull()
    )
    category = F.col("product_category")
    mismatch = category.isNull() | (F.translate(category, " ", "_") != F.col("file_category"))
    return rows.groupBy("file_name", "file_category").agg(
        F.count("*").alias("n_rows"),
        F.count(F.when(mismatch, 1)).alias("n_mismatch"),
        F.count(F.when(category.isNull(), 1)).alias("n_null_category"),
    )


def rating_trend_by_month(reviews: DataFrame) -> DataFrame:
    """Per category and month written: review count, mean rating and five-star count."""
    rows = reviews.where(
        F.col("product_category").isNotNull() & F.col("star_rating").isNotNull() & F.col("review_date").isNotNull()
    )
    return rows.groupBy("product_category", F.trunc("review_date", "month").alias("month")).agg(
        F.count("*").alias("n_reviews"),
        F.avg("star_rating").alias("mean_rating"),
        F.count(F.when(F.col("star_rating") == 5, 1)).alias("n_five_star"),
    )


def late_review_report(reviews: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per file: rows, dated rows, rows received long after writing, worst delay and rows received before writing."""
    lag = F.datediff(utc_date(F.col("ingested_at")), F.col("review_date"))
    rows = reviews.select("file_name", lag.alias("lag_days"))
    return rows.groupBy("file_name").agg(
        F.count("*").alias("n_rows"),
        F.count("lag_days").alias("n_dated"),
        F.count(F.when(F.col("lag_days") > late_after_days, 1)).alias("n_late"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
        F.count(F.when(F.col("lag_days") < 0, 1)).alias("n_before_written"),
    )


def product_listing_rollup(reviews: DataFrame) -> DataFrame:
    """Per product parent: reviews, distinct listings, titles and categories, and mean rating."""
    rows = reviews.where(F.col("product_parent").isNotNull())
    return rows.groupBy("product_parent").agg(
        F.count("*").alias("n_reviews"),
        F.countDistinct("product_id").alias("n_listings"),
        F.countDistinct("product_title").alias("n_titles"),
        F.countDistinct("product_category").alias("n_categories"),
        F.avg("star_rating").alias("mean_rating"),
    )
