"""Loading, cleaning and reporting jobs over a data folder.

``review_lines`` holds the raw lines of export files; ``reviews`` holds rows
already typed by the fixed schema with the file they came from and the time
they were received.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.functions.labels import corpus_label, file_category, has_marker
from revscope.operators import author_rings as rings
from revscope.operators import profiles, quality, rating_history
from revscope.operators.bursts import author_bursts
from revscope.operators.outliers import rating_outliers
from revscope.operators.ranking import drop_incomplete
from revscope.operators.titles import similar_titles
from revscope.session import run_folder
from revscope.sources.review_files import parse_matching_lines, parse_raw_lines, parse_typed_lines
from revscope.sources.schema import COMPLETE_COLUMNS, RANKABLE_COLUMNS
from revscope.sources.tables import read_table, save_table


def load_review_files(spark: SparkSession, data_dir: str, output: str | None = None, overwrite: bool = False) -> DataFrame:
    """Typed review rows of every export file under the fixed schema, saved as a table."""
    typed = parse_typed_lines(read_table(spark, data_dir, "review_lines"))
    return save_table(typed, output or f"{run_folder(spark, 'load_review_files')}/reviews", overwrite)


def scan_matching_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the files whose name carries the export marker, tagged with the name's category."""
    return parse_matching_lines(read_table(spark, data_dir, "review_lines"))


def review_file_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file name seen in either table, with its marker flag, category and output label."""
    names = (
        read_table(spark, data_dir, "reviews").select("file_name")
        .union(read_table(spark, data_dir, "review_lines").select("file_name"))
        .distinct()
    )
    return names.select(
        "file_name",
        has_marker("file_name").alias("has_marker"),
        file_category("file_name").alias("file_category"),
        corpus_label("file_name").alias("corpus_label"),
    )


def parse_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyword jobs' line reader: review id, rating and body of every non-header line."""
    return parse_raw_lines(read_table(spark, data_dir, "review_lines"))


def complete_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with all eight columns the global-prior rankings need."""
    return drop_incomplete(read_table(spark, data_dir, "reviews"))


def ranking_ready_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews the per-file ranking can use, projected to what it reads."""
    rows = drop_incomplete(read_table(spark, data_dir, "reviews"), RANKABLE_COLUMNS)
    return rows.select("file_name", "product_parent", "product_title", "star_rating")


def review_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, how many rows each cleaning rule would drop or flag."""
    return quality.validation_summary(read_table(spark, data_dir, "reviews"))


def repeated_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review ids with more than one row: copies, versions, files and ratings."""
    return quality.repeated_ids(read_table(spark, data_dir, "reviews"))


def deduplicated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with exact repeated rows collapsed to one copy."""
    return read_table(spark, data_dir, "reviews").distinct()


def latest_review_versions(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Upsert all deliveries into a review table keyed by review id and return the merged table.

    ``table`` is an existing keyed table to merge into (none: start empty);
    the merged table is written to ``output``. Merging the same deliveries
    again leaves the table unchanged.
    """
    deliveries = read_table(spark, data_dir, "reviews")
    current = spark.read.parquet(table) if table else None
    merged = quality.merge_latest(current, deliveries)
    return save_table(merged, output or f"{run_folder(spark, 'latest_review_versions')}/reviews", overwrite)


def category_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: review count and the spread of star ratings."""
    return profiles.category_rating_profile(read_table(spark, data_dir, "reviews"))


def parent_title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product parents listed under several titles, which rank as separate products."""
    return profiles.parent_title_variants(read_table(spark, data_dir, "reviews"))


def category_label_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category-named file, rows whose category differs from the file name's."""
    return profiles.category_label_mismatch(read_table(spark, data_dir, "reviews"))


def rating_trend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly review counts and mean rating per category."""
    return profiles.rating_trend_by_month(read_table(spark, data_dir, "reviews"))


def late_review_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, rows received long after they were written and the worst delay."""
    return profiles.late_review_report(read_table(spark, data_dir, "reviews"))


def product_listing_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product parent, its listings, titles and categories with review counts."""
    return profiles.product_listing_rollup(read_table(spark, data_dir, "reviews"))


def quarantined_review_lines(spark: SparkSession, data_dir: str, output: str | None = None, overwrite: bool = False) -> DataFrame:
    """Data lines that the global-prior rankings cannot use, as stored, with the required fields that are null after parsing.

    They are saved to a quarantine table of their own, so that exports can be repaired.
    """
    parsed = parse_typed_lines(read_table(spark, data_dir, "review_lines"), keep=["line_no", "line"])
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in COMPLETE_COLUMNS]))
    lost = parsed.select("file_name", "line_no", "line", missing.alias("lost_fields")).where(F.size("lost_fields") > 0)
    return save_table(lost, output or f"{run_folder(spark, 'quarantined_review_lines')}/lines", overwrite)


def reviewer_burst_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors who post at least three reviews of one product within days, as a sign of campaigns."""
    return author_bursts(read_table(spark, data_dir, "reviews"))


def author_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of authors who keep reviewing the same products, as a sign of coordinated reviews."""
    return rings.author_rings(read_table(spark, data_dir, "reviews"))


def rating_at_writing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review with the rating its product showed when it was written, to see whether earlier ratings sway later ones."""
    return rating_history.ratings_before(read_table(spark, data_dir, "reviews"))


def rating_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """When a product's mean rating shifted: its history cut into periods of steady rating."""
    return rating_history.rating_periods(read_table(spark, data_dir, "reviews"))


def similar_product_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of product parents whose titles probably name the same product, which the rankings treat as competitors."""
    return similar_titles(read_table(spark, data_dir, "reviews"))


def rating_cube_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of category, year and purchase type whose ratings stand out from all other reviews."""
    reviews = read_table(spark, data_dir, "reviews").withColumn("review_year", F.year("review_date"))
    return rating_outliers(reviews, ["product_category", "review_year", "verified_purchase"])
