"""Cleaning and data-quality operators over typed review rows.

Exact repeats are counted by a digest of the whole row, so the texts of reviews are not
shuffled, and Spark combines equal rows map-side before that. The latest
version of a review is chosen with a ``max`` over a struct that starts with
the ordering columns: a combinable aggregate, so a review id delivered a
million times is reduced inside each task before anything moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.sources.schema import COMPLETE_COLUMNS, RANKABLE_COLUMNS


def any_null(columns: Sequence[str]) -> Column:
    """True when at least one of ``columns`` is null."""
    condition = F.lit(False)
    for c in columns:
        condition = condition | F.col(c).isNull()
    return condition


def distinct_row_counts(rows: DataFrame, keep: dict[str, Column]) -> DataFrame:
    """Each distinct row (all columns, nulls equal) with how many times it occurs, as ``_copies``.

    Of its values only those in ``keep`` stay, which have to be functions of the row.
    """
    values = [F.col(c).cast("string") for c in rows.columns]
    parts = [F.coalesce(F.concat(F.length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    digested = rows.select(*[value.alias(name) for name, value in keep.items()], F.sha2(F.concat(*parts), 256).alias("_digest"))
    return digested.groupBy(*keep, "_digest").agg(F.count("*").alias("_copies")).drop("_digest")


def validation_summary(reviews: DataFrame) -> DataFrame:
    """Per file: rows, and how many rows each cleaning rule of the rankings would drop or flag.

    One grouping gives the distinct rows with their copy counts and what each rule says
    of them; all counts follow from one further grouping by file.
    """
    rating = F.col("star_rating")
    copies = F.col("_copies")
    rules = {
        "n_incomplete": any_null(COMPLETE_COLUMNS),
        "n_unrankable": any_null(RANKABLE_COLUMNS),
        "n_rating_out_of_range": rating.isNotNull() & ~rating.between(1, 5),
        "n_votes_inconsistent": F.coalesce(F.col("helpful_votes") > F.col("total_votes"), F.lit(False)),
    }
    counted = distinct_row_counts(reviews, {"file_name": F.col("file_name")} | rules)
    return counted.groupBy("file_name").agg(
        F.sum(copies).alias("n_rows"),
        *[F.sum(F.when(F.col(rule), copies).otherwise(0)).alias(rule) for rule in rules],
        F.sum(copies - 1).alias("n_exact_repeats"),
    ).select(
        "file_name",
        *[
            F.col(c).cast("long").alias(c)
            for c in [
                "n_rows",
                "n_incomplete",
                "n_unrankable",
                "n_rating_out_of_range",
                "n_votes_inconsistent",
                "n_exact_repeats",
            ]
        ],
    )


def repeated_ids(reviews: DataFrame) -> DataFrame:
    """Review ids occurring in more than one row: copies, distinct versions, files and ratings."""
    kept = {c: F.col(c) for c in ("review_id", "file_name", "star_rating")}
    counted = distinct_row_counts(reviews.where(F.col("review_id").isNotNull()), kept)
    return (
        counted.groupBy("review_id")
        .agg(
            F.sum("_copies").cast("long").alias("n_rows"),
            F.count("*").alias("n_versions"),
            F.countDistinct("file_name").alias("n_files"),
            F.countDistinct("star_rating").alias("n_ratings"),
        )
        .where(F.col("n_rows") >= 2)
    )


def latest_versions(deliveries: DataFrame, key: str = "review_id", order: Sequence[str] = ("ingested_at", "file_name")) -> DataFrame:
    """One row per key: the delivery with the greatest ``order`` values; rows with a null key are left out.

    Merging is associative, commutative and idempotent, so the result does
    not depend on how deliveries are batched, ordered or replayed.
    """
    others = [c for c in deliveries.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others])
    best = deliveries.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(packed).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in deliveries.columns if c != key])


def merge_latest(current: DataFrame | None, deliveries: DataFrame, key: str = "review_id") -> DataFrame:
    """Upsert ``deliveries`` into the keyed table ``current`` (later deliveries win)."""
    combined = deliveries if current is None else current.unionByName(deliveries.select(*current.columns))
    return latest_versions(combined, key)
