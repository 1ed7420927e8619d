"""Ranking jobs over a data folder.

Each job takes a session and the folder holding the input tables and returns
its result as a DataFrame. Jobs that publish winners also write them as one
CSV file with a header; by default into a fresh folder under the session's
checkpoint folder, and an existing output is only replaced when ``overwrite``
is requested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revscope.functions.labels import file_category, name_to_row_category
from revscope.functions.scoring import DEFAULT_MIN_AVERAGE, DEFAULT_PRIOR_STRENGTH
from revscope.operators import ranking
from revscope.operators.leniency import author_adjusted_ratings
from revscope.operators.numbering import number_within
from revscope.session import materialize, run_folder
from revscope.sources.review_files import parse_typed_lines, scan_review_tsv
from revscope.sources.schema import COMPLETE_COLUMNS, PRODUCT_KEY, WINNER_COLUMNS
from revscope.sources.tables import read_table, write_single_csv

# Prior strengths compared by the sensitivity report.
PRIOR_STRENGTHS = [0, 10, 50, 200, 1000]


def publish_winners(spark: SparkSession, winners: DataFrame, job: str, output: str | None, overwrite: bool) -> DataFrame:
    """Save the winners once, write them as a single CSV file, and return the saved rows."""
    saved = materialize(winners)
    write_single_csv(saved, output or f"{run_folder(spark, job)}/winners.csv", overwrite)
    return saved


def top_products_global_prior(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
    strength: int = DEFAULT_PRIOR_STRENGTH,
) -> DataFrame:
    """One winner per category by Bayesian average against the global mean rating."""
    winners = ranking.top_products(read_table(spark, data_dir, "reviews"), strength)
    return publish_winners(spark, winners, "top_products_global_prior", output, overwrite)


def top_products_min_average(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
    strength: int = DEFAULT_PRIOR_STRENGTH,
    min_average: float = DEFAULT_MIN_AVERAGE,
) -> DataFrame:
    """One winner per category among products whose raw average reaches ``min_average``."""
    winners = ranking.top_products(read_table(spark, data_dir, "reviews"), strength, min_average)
    return publish_winners(spark, winners, "top_products_min_average", output, overwrite)


def top_products_file_prior(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
    strength: int = DEFAULT_PRIOR_STRENGTH,
    min_average: float = DEFAULT_MIN_AVERAGE,
) -> DataFrame:
    """All tied winners of each category-named export file, each file with its own prior."""
    winners = ranking.top_products_per_file(read_table(spark, data_dir, "reviews"), strength, min_average)
    return publish_winners(spark, winners, "top_products_file_prior", output, overwrite)


def top_products_from_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
    strength: int = DEFAULT_PRIOR_STRENGTH,
) -> DataFrame:
    """The global-prior ranking run end to end from the raw lines of the export files."""
    typed = parse_typed_lines(read_table(spark, data_dir, "review_lines"))
    winners = ranking.top_products(typed, strength)
    return publish_winners(spark, winners, "top_products_from_files", output, overwrite)


def top_products_ties_global_prior(spark: SparkSession, data_dir: str, strength: int = DEFAULT_PRIOR_STRENGTH) -> DataFrame:
    """Every product tied at its category's best global-prior score."""
    return ranking.top_products(read_table(spark, data_dir, "reviews"), strength, keep_ties=True)


def category_leaderboard(spark: SparkSession, data_dir: str, strength: int = DEFAULT_PRIOR_STRENGTH) -> DataFrame:
    """Every product scored with the global prior and numbered within its category, best first.

    The numbering splits a large category across many tasks (see
    :func:`revscope.operators.numbering.number_within`).
    """
    return leaderboard(read_table(spark, data_dir, "reviews"), strength)


def leaderboard(reviews: DataFrame, strength: int = DEFAULT_PRIOR_STRENGTH) -> DataFrame:
    """The products of complete reviews with their global-prior score and position within their category."""
    numbered = number_within(
        ranking.scored_global(reviews, strength),
        group=["product_category"],
        order=[F.col("bayes_rating").desc(), F.col("product_parent").asc(), F.col("product_title").asc()],
        name="position",
    )
    columns = ["product_category", "product_parent", "product_title", "n_ratings", "avg_rating", "bayes_rating"]
    return numbered.select(*columns, F.col("position").cast("int").alias("position"))


def title_merged_ranking(spark: SparkSession, data_dir: str, strength: int = DEFAULT_PRIOR_STRENGTH) -> DataFrame:
    """The leaderboard with all titles of one product parent as one product, so that renamed listings don't compete."""
    stats = ranking.product_stats(ranking.drop_incomplete(read_table(spark, data_dir, "reviews")))
    merged = ranking.merge_titles(stats)
    scored = ranking.score_products(merged, ranking.pooled_mean(merged), strength)
    order = [F.col("bayes_rating").desc(), F.col("product_parent").asc()]
    numbered = number_within(scored, group=["product_category"], order=order, name="position")
    return numbered.select(*WINNER_COLUMNS, "n_titles", F.col("position").cast("int").alias("position"))


def verified_purchase_ranking(spark: SparkSession, data_dir: str, strength: int = DEFAULT_PRIOR_STRENGTH) -> DataFrame:
    """Every product's score and position over all reviews next to those over verified purchases only."""
    reviews = read_table(spark, data_dir, "reviews")
    verified = leaderboard(reviews.where(F.col("verified_purchase") == "Y"), strength).select(
        *PRODUCT_KEY,
        F.col("n_ratings").alias("n_verified"),
        F.col("bayes_rating").alias("verified_bayes_rating"),
        F.col("position").alias("verified_position"),
    )
    return leaderboard(reviews, strength).join(verified, PRODUCT_KEY, "left").select(
        "product_category", "product_parent", "product_title", "n_ratings", "bayes_rating", "position",
        F.coalesce("n_verified", F.lit(0)).cast("long").alias("n_verified"), "verified_bayes_rating", "verified_position",
    )


def author_adjusted_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product's rating without its authors' leniency, numbered within its category, best first."""
    numbered = number_within(
        author_adjusted_ratings(read_table(spark, data_dir, "reviews")),
        group=["product_category"],
        order=[F.col("adjusted_rating").desc(), F.col("product_parent").asc(), F.col("product_title").asc()],
        name="position",
    )
    columns = ["product_category", "product_parent", "product_title", "n_ratings", "adjusted_rating"]
    return numbered.select(*columns, F.col("position").cast("int").alias("position"))


def category_winner_history(spark: SparkSession, data_dir: str, strength: int = DEFAULT_PRIOR_STRENGTH) -> DataFrame:
    """Each category's winner among the reviews of each year, against the mean of all years, and whether it is a new one."""
    rows = ranking.drop_incomplete(read_table(spark, data_dir, "reviews")).withColumn("review_year", F.year("review_date"))
    stats = ranking.product_stats(rows, [*PRODUCT_KEY, "review_year"])
    scored = ranking.score_products(stats, ranking.pooled_mean(stats), strength)
    winners = ranking.pick_winners(scored, group=("product_category", "review_year"))
    leader = F.struct("product_parent", "product_title")
    before = F.lag(leader).over(Window.partitionBy("product_category").orderBy("review_year"))
    return winners.withColumn("new_leader", F.when(before.isNotNull(), leader != before)).select(
        "product_category", "review_year", "product_parent", "product_title", "bayes_rating", "avg_rating", "n_ratings", "new_leader"
    )


def winner_companion_products(spark: SparkSession, data_dir: str, companions: int = 10) -> DataFrame:
    """For each category's winner, the products whose authors overlap most with its own, by shared over all authors.

    Only the few winners' authors are joined to the (product, author) pairs, so an author who
    reviewed everything adds one row per winner and product.
    """
    reviews = read_table(spark, data_dir, "reviews")
    winners = ranking.top_products(reviews).select("product_category", "product_parent")
    pairs = materialize(ranking.drop_incomplete(reviews).select("product_parent", "customer_id").distinct())
    sizes = pairs.groupBy("product_parent").agg(F.count("*").alias("n_authors"))
    own = pairs.join(winners.select("product_parent").distinct(), "product_parent")
    others = pairs.withColumnRenamed("product_parent", "companion_parent")
    shared = own.join(others, "customer_id").where("product_parent != companion_parent")
    shared = shared.groupBy("product_parent", "companion_parent").agg(F.count("*").alias("n_shared"))
    either = F.col("n_authors") + F.col("n_companion") - F.col("n_shared")
    similar = (
        shared.join(sizes, "product_parent")
        .join(sizes.select(F.col("product_parent").alias("companion_parent"), F.col("n_authors").alias("n_companion")), "companion_parent")
        .withColumn("similarity", F.col("n_shared") / either)
    )
    order = Window.partitionBy("product_parent").orderBy(F.desc("similarity"), F.desc("n_shared"), "companion_parent")
    best = similar.withColumn("position", F.row_number().over(order)).where(F.col("position") <= companions)
    return winners.join(best, "product_parent").select(
        "product_category", "product_parent", "companion_parent", "n_shared", "similarity", "position"
    )


def rank_review_folder(spark: SparkSession, path: str, output: str | None = None, overwrite: bool = False, strength: int = DEFAULT_PRIOR_STRENGTH) -> DataFrame:
    """All three category rankings of the export files in a folder, told apart by ``ranking``.

    Each ranking is also written as one CSV file named after it.
    """
    reviews = materialize(scan_review_tsv(spark, path).select("file_name", *COMPLETE_COLUMNS))
    rankings = {
        "global_prior": ranking.top_products(reviews, strength),
        "min_average": ranking.top_products(reviews, strength, DEFAULT_MIN_AVERAGE),
        "file_prior": ranking.top_products_per_file(reviews, strength),
    }
    folder = output or run_folder(spark, "rank_review_folder")
    saved = [
        publish_winners(spark, winners, name, f"{folder}/{name}.csv", overwrite).select(F.lit(name).alias("ranking"), *WINNER_COLUMNS)
        for name, winners in rankings.items()
    ]
    return saved[0].unionByName(saved[1]).unionByName(saved[2])


def product_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum and mean rating of every (parent, category, title) product."""
    reviews = read_table(spark, data_dir, "reviews")
    rows = ranking.drop_incomplete(reviews, ["product_parent", "product_category", "product_title", "star_rating"])
    return ranking.product_stats(rows).select(
        "product_parent", "product_category", "product_title", "n_ratings", "rating_sum", "avg_rating"
    )


def global_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """The global prior: count and mean rating of the complete reviews (one row)."""
    rows = ranking.drop_incomplete(read_table(spark, data_dir, "reviews"))
    return rows.agg(F.count("star_rating").alias("n_ratings"), F.avg("star_rating").alias("mean_rating"))


def file_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file, the mean rating that serves as that file's prior."""
    rows = ranking.drop_incomplete(read_table(spark, data_dir, "reviews"), ["product_parent", "product_title", "star_rating"])
    return (
        rows.groupBy("file_name")
        .agg(F.count("star_rating").alias("n_ratings"), F.avg("star_rating").alias("mean_rating"))
        .select("file_name", file_category("file_name").alias("product_category"), "n_ratings", "mean_rating")
    )


def best_score_per_file(
    spark: SparkSession,
    data_dir: str,
    strength: int = DEFAULT_PRIOR_STRENGTH,
    min_average: float = DEFAULT_MIN_AVERAGE,
) -> DataFrame:
    """Per file (whatever its name): the best floored per-file score and how many products reach it."""
    scored = ranking.per_file_scored(read_table(spark, data_dir, "reviews"), strength, min_average)
    return ranking.best_per_file(scored)


def products_min_average(
    spark: SparkSession,
    data_dir: str,
    strength: int = DEFAULT_PRIOR_STRENGTH,
    min_average: float = DEFAULT_MIN_AVERAGE,
) -> DataFrame:
    """Every product whose raw average reaches the floor, scored with the global prior."""
    scored = ranking.scored_global(read_table(spark, data_dir, "reviews"), strength)
    return scored.where(F.col("avg_rating") >= min_average).select(
        "product_category", "product_parent", "product_title", "n_ratings", "avg_rating", "bayes_rating"
    )


def winners_by_prior_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category winners under several prior strengths, to show how the weight of the prior moves them."""
    return ranking.strength_sweep(read_table(spark, data_dir, "reviews"), PRIOR_STRENGTHS)


def variant_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: the global-prior winner, the floored winner and the per-file winners side by side."""
    reviews = read_table(spark, data_dir, "reviews")
    a = ranking.top_products(reviews).select(
        "product_category", F.col("product_parent").alias("a_parent"), F.col("product_title").alias("a_title")
    )
    b = ranking.top_products(reviews, min_average=DEFAULT_MIN_AVERAGE).select(
        "product_category", F.col("product_parent").alias("b_parent"), F.col("product_title").alias("b_title")
    )
    c = (
        ranking.top_products_per_file(reviews)
        .select(name_to_row_category(F.col("product_category")).alias("product_category"), "product_parent")
        .groupBy("product_category")
        .agg(F.array_sort(F.collect_set("product_parent")).alias("c_parents"))
    )
    joined = a.join(b, "product_category", "left").join(c, "product_category", "left")
    c_parents = F.coalesce(F.col("c_parents"), F.array().cast("array<string>"))
    return joined.select(
        "product_category",
        "a_parent",
        "a_title",
        "b_parent",
        "b_title",
        c_parents.alias("c_parents"),
        ((F.col("a_parent") == F.col("b_parent")) & (F.col("a_title") == F.col("b_title")))
        .eqNullSafe(True)
        .alias("a_equals_b"),
        F.array_contains(c_parents, F.col("a_parent")).alias("a_in_c"),
    )


def category_split_winners(
    spark: SparkSession,
    data_dir: str,
    strength: int = DEFAULT_PRIOR_STRENGTH,
    min_average: float = DEFAULT_MIN_AVERAGE,
) -> DataFrame:
    """Per file-name category: how many files it spans and how many distinct per-file winners they give."""
    files = ranking.category_file_rows(read_table(spark, data_dir, "reviews"))
    scored = ranking.per_file_scored(files, strength, min_average, carry=["file_category"])
    winners = ranking.at_file_best(scored)
    per_label = winners.groupBy("file_category").agg(
        F.countDistinct("file_name").alias("n_files_with_winner"),
        F.countDistinct("product_parent", "product_title").alias("n_distinct_winners"),
        F.max("bayes_rating").alias("max_bayes_rating"),
    )
    spans = files.groupBy("file_category").agg(F.countDistinct("file_name").alias("n_files"))
    return spans.join(per_label, "file_category", "left").select(
        F.col("file_category").alias("product_category"),
        "n_files",
        F.coalesce("n_files_with_winner", F.lit(0)).cast("long").alias("n_files_with_winner"),
        F.coalesce("n_distinct_winners", F.lit(0)).cast("long").alias("n_distinct_winners"),
        "max_bayes_rating",
    )
