"""Best product per category by Bayesian average star rating.

A product's raw mean rating is shrunk towards a prior mean by ``c`` pseudo
ratings, so that a product with three five-star reviews does not beat one with
thousands of mostly five-star reviews. Three presets cover the ways the
ranking is run:

* global prior, one winner per category (:func:`top_products`);
* the same among products whose raw average reaches a floor
  (:func:`top_products` with ``min_average``);
* each export file ranked on its own, with the file's mean as prior, a
  floor, and every tied winner kept (:func:`top_products_per_file`).

All statistics come from one grouped aggregation, which Spark combines map-side
before shuffling, so a product holding a large share of all reviews costs no
more than any other. Priors are derived from those statistics (the mean over
reviews equals the summed ratings over the summed counts), which saves a second
pass over the reviews. Winners are chosen with a ranking window that Spark
trims per partition before the shuffle (``WindowGroupLimit``), so a category
holding a third of all products still sends only its local leaders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revscope.functions.labels import file_category, has_marker
from revscope.functions.scoring import DEFAULT_MIN_AVERAGE, DEFAULT_PRIOR_STRENGTH, bayesian_average
from revscope.sources.schema import COMPLETE_COLUMNS, PRODUCT_KEY, RANKABLE_COLUMNS, WINNER_COLUMNS


def drop_incomplete(reviews: DataFrame, required: Sequence[str] = COMPLETE_COLUMNS) -> DataFrame:
    """Rows with none of ``required`` null; other columns may be null, empty strings stay."""
    condition = F.lit(True)
    for c in required:
        condition = condition & F.col(c).isNotNull()
    return reviews.where(condition)


def product_stats(rows: DataFrame, keys: Sequence[str] = PRODUCT_KEY, rating: str = "star_rating") -> DataFrame:
    """Count, sum and mean of ratings per product; repeated rows count each time."""
    return (
        rows.groupBy(*keys)
        .agg(F.count(rating).alias("n_ratings"), F.sum(rating).cast("long").alias("rating_sum"))
        .withColumn("avg_rating", F.col("rating_sum") / F.col("n_ratings"))
    )


def pooled_mean(stats: DataFrame) -> Column:
    """The mean rating over all reviews behind ``stats``, as a scalar subquery."""
    return stats.select(F.sum("rating_sum") / F.sum("n_ratings")).scalar()


def score_products(stats: DataFrame, prior: Column, strength: Column | int = DEFAULT_PRIOR_STRENGTH) -> DataFrame:
    """Add ``bayes_rating`` to per-product statistics."""
    return stats.withColumn(
        "bayes_rating", bayesian_average(F.col("avg_rating"), F.col("n_ratings"), prior, strength)
    )


def category_order(group: Sequence[str] = ("product_category",)) -> Window:
    """Best score first; ties to the smaller parent, then the smaller title (code-point order)."""
    return Window.partitionBy(*group).orderBy(
        F.col("bayes_rating").desc(), F.col("product_parent").asc(), F.col("product_title").asc()
    )


def scored_global(reviews: DataFrame, strength: Column | int = DEFAULT_PRIOR_STRENGTH) -> DataFrame:
    """Complete reviews folded into scored products under the global prior."""
    stats = product_stats(drop_incomplete(reviews))
    return score_products(stats, pooled_mean(stats), strength)


def pick_winners(scored: DataFrame, group: Sequence[str] = ("product_category",), keep_ties: bool = False) -> DataFrame:
    """Best product per group: exactly one with a deterministic tie-break, or all tied at the top."""
    if keep_ties:
        ranked = scored.withColumn(
            "_rank", F.rank().over(Window.partitionBy(*group).orderBy(F.col("bayes_rating").desc()))
        )
        return ranked.where(F.col("_rank") == 1).drop("_rank")
    ranked = scored.withColumn("_rank", F.row_number().over(category_order(group)))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def top_products(
    reviews: DataFrame,
    strength: int = DEFAULT_PRIOR_STRENGTH,
    min_average: float | None = None,
    keep_ties: bool = False,
) -> DataFrame:
    """Category winners under the global prior.

    Rows need all eight ranking columns; the prior is the mean rating over those
    rows, taken before any product is rejected by ``min_average``. A product is
    (parent, category, title), so one parent listed under two titles competes
    twice. With ``min_average`` a category whose products all fall below it has
    no row.
    """
    scored = scored_global(reviews, strength)
    if min_average is not None:
        scored = scored.where(F.col("avg_rating") >= min_average)
    return pick_winners(scored, keep_ties=keep_ties).select(*WINNER_COLUMNS)


def merge_titles(stats: DataFrame) -> DataFrame:
    """Product statistics with all titles of a parent in a category as one product.

    ``product_title`` becomes the title with the most ratings, ties to the smaller; ``n_titles`` counts them.
    """
    merged = stats.groupBy("product_category", "product_parent").agg(
        F.min(F.struct((-F.col("n_ratings")).alias("fewest"), "product_title"))["product_title"].alias("product_title"),
        F.sum("n_ratings").alias("n_ratings"),
        F.sum("rating_sum").alias("rating_sum"),
        F.count("*").alias("n_titles"),
    )
    return merged.withColumn("avg_rating", F.col("rating_sum") / F.col("n_ratings"))


def category_file_rows(reviews: DataFrame) -> DataFrame:
    """Rows of review-export files whose name carries a category, labelled with it."""
    return reviews.where(has_marker("file_name")).withColumn("file_category", file_category("file_name")).where(
        F.col("file_category").isNotNull()
    )


def per_file_scored(
    reviews: DataFrame,
    strength: int = DEFAULT_PRIOR_STRENGTH,
    min_average: float | None = DEFAULT_MIN_AVERAGE,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Products of each file scored against that file's own mean rating.

    A product is (parent, title) within one file. ``carry`` names columns that
    are functions of the file name (such as its category label) to keep. The
    per-file priors form a table with one row per file, which adaptive
    execution broadcasts when it is small and shuffle-joins otherwise.
    """
    rows = drop_incomplete(reviews, RANKABLE_COLUMNS)
    stats = product_stats(rows, ["file_name", *carry, "product_parent", "product_title"])
    priors = stats.groupBy("file_name").agg((F.sum("rating_sum") / F.sum("n_ratings")).alias("file_prior"))
    scored = score_products(stats.join(priors, "file_name"), F.col("file_prior"), strength)
    if min_average is not None:
        scored = scored.where(F.col("avg_rating") >= min_average)
    return scored


def at_file_best(scored: DataFrame) -> DataFrame:
    """Every scored product tied at its file's highest score, with that score."""
    best = scored.groupBy("file_name").agg(F.max("bayes_rating").alias("max_bayes_rating"))
    return scored.join(best, "file_name").where(F.col("bayes_rating") == F.col("max_bayes_rating"))


def best_per_file(scored: DataFrame) -> DataFrame:
    """Highest score per file and how many products reach it."""
    return at_file_best(scored).groupBy("file_name", "max_bayes_rating").agg(F.count("*").alias("n_at_max"))


def top_products_per_file(
    reviews: DataFrame,
    strength: int = DEFAULT_PRIOR_STRENGTH,
    min_average: float | None = DEFAULT_MIN_AVERAGE,
) -> DataFrame:
    """Winners of each category-named export file, each file ranked on its own.

    Only files whose name carries the export marker and a ``_us_<X>_v1_``
    category are read; the label ``X`` (underscores kept) becomes
    ``product_category``. Every product tied at a file's best score is kept, so
    a category spread over several files gets winners from each.
    """
    scored = per_file_scored(category_file_rows(reviews), strength, min_average, carry=["file_category"])
    return pick_winners(scored, ("file_name",), keep_ties=True).select(
        F.col("file_category").alias("product_category"),
        "product_parent",
        "product_title",
        "bayes_rating",
        "avg_rating",
        "n_ratings",
    )


def strength_sweep(reviews: DataFrame, strengths: Sequence[int]) -> DataFrame:
    """Category winners for several prior strengths from one pass over the reviews.

    The product statistics are computed once; each product row is repeated
    once per strength (a narrow step), and one ranking window partitioned by
    (strength, category) picks all winners.
    """
    stats = product_stats(drop_incomplete(reviews))
    prior = pooled_mean(stats)
    swept = stats.withColumn("prior_strength", F.explode(F.array(*[F.lit(int(c)) for c in strengths])))
    scored = score_products(swept, prior, F.col("prior_strength"))
    winners = pick_winners(scored, group=("prior_strength", "product_category"))
    return winners.select("prior_strength", *WINNER_COLUMNS)
