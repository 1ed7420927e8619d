"""Approximate and statistical views of the reviews.

* Distinct authors per category use HyperLogLog++ (``approx_count_distinct``),
  whose sketches merge across partitions, so the estimate does not depend on
  partitioning.
* Length quantiles use Spark's mergeable quantile summaries
  (``percentile_approx``), which return values that occur in the data.
* Heavy-hitter terms use Spark's frequent-item sketch (``approx_top_k``), which
  keeps a fixed number of counters per task and merges them.
* Winner stability uses the Poisson bootstrap on counts per product and star
  rating, so its cost follows the number of products, not reviews times rounds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.functions.text import tokenize
from revscope.operators import ranking
from revscope.operators.keywords import MIN_TERM_LENGTH
from revscope.session import materialize
from revscope.sources.schema import PRODUCT_KEY, WINNER_COLUMNS

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Quantiles of the body-length report.
LENGTH_QUANTILES = [0.5, 0.9, 0.99]
# Counters of the frequent-item sketch.
HEAVY_HITTER_COUNTERS = 16_384
# Terms reported by the heavy-hitter job: estimated count at least this share of all occurrences.
HEAVY_HITTER_SHARE = 0.001


def distinct_reviewers(reviews: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per category: exact row count and estimated number of distinct authors."""
    rows = reviews.where(F.col("product_category").isNotNull() & F.col("customer_id").isNotNull())
    return rows.groupBy("product_category").agg(
        F.count("*").alias("n_rows"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_reviewers"),
    )


def body_length_quantiles(reviews: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per category: number of bodies and approximate 50th, 90th and 99th percentile of their length."""
    rows = reviews.where(F.col("product_category").isNotNull() & F.col("review_body").isNotNull())
    q = F.percentile_approx(F.length("review_body"), LENGTH_QUANTILES, accuracy)
    agg = rows.groupBy("product_category").agg(F.count("*").alias("n_bodies"), q.alias("_q"))
    return agg.select(
        "product_category",
        "n_bodies",
        *[F.col("_q")[i].cast("int").alias(f"p{round(p * 100)}") for i, p in enumerate(LENGTH_QUANTILES)],
    )


def term_rows(docs: DataFrame, lexicon: DataFrame, stop_words: DataFrame, body: str = "review_body", key: str = "review_id") -> DataFrame:
    """One row per analysis-term occurrence of the bodies, which are dealt out by ``key`` to spread the work."""
    lemmas = lexicon.groupBy(F.col("form").alias("token")).agg(F.min("lemma").alias("lemma"))
    stops = stop_words.select(F.col("word").alias("term")).distinct()
    tokens = docs.select(key, body).repartition(key).select(F.explode(tokenize(F.col(body))).alias("token"))
    terms = tokens.join(lemmas, "token", "left").select(F.coalesce("lemma", "token").alias("term"))
    return terms.join(stops, "term", "left_anti").where(F.length("term") >= MIN_TERM_LENGTH)


def heavy_hitters(terms: DataFrame, tracked: int = HEAVY_HITTER_COUNTERS, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Terms whose estimated count reaches ``share`` of all occurrences, with the estimate.

    One mergeable sketch of ``tracked`` counters per task. An estimate is never below the true
    count and above it by at most ``3.5 / tracked`` of all occurrences.
    """
    reported = math.ceil(1 / (share - 3.5 / tracked))
    top = F.expr(f"approx_top_k(term, {reported}, {tracked})")
    sketch = terms.agg(F.count("*").alias("total"), top.alias("top"))
    found = sketch.select("total", F.inline("top"))
    return found.where(F.col("count") >= F.col("total") * share).select(F.col("item").alias("term"), F.col("count").alias("est_count"))


def bootstrap_draws(counts: DataFrame, rounds: int, seed: int) -> DataFrame:
    """How often each rating of each product is drawn in each round: ``Poisson(count)``.

    That is the sum of one ``Poisson(1)`` draw per review, so no review is copied. The draws are
    saved, so that a repeated task cannot change them halfway.
    """
    key = [*PRODUCT_KEY, "star_rating"]

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rng = np.random.default_rng([seed, *pd.util.hash_pandas_object(batch[key].iloc[:1], index=False)])
            yield batch[key].assign(draws=list(rng.poisson(batch["n"].to_numpy()[:, None], (len(batch), rounds))))

    types = {f.name: f.dataType.simpleString() for f in counts.schema.fields}
    schema = ", ".join(f"{c} {types[c]}" for c in key) + ", draws array<bigint>"
    return materialize(counts.mapInPandas(draw, schema))


def winner_stability(reviews: DataFrame, rounds: int = 20, seed: int = 7, strength: int = ranking.DEFAULT_PRIOR_STRENGTH) -> DataFrame:
    """Per category: the global-prior winner and the share of bootstrap rounds in which it still wins.

    Each round draws every complete review a ``Poisson(1)`` number of times; product statistics,
    the prior and the winners are then computed per round exactly as in the full ranking.
    """
    counts = ranking.drop_incomplete(reviews).groupBy(*PRODUCT_KEY, "star_rating").agg(F.count("*").alias("n"))
    draws = bootstrap_draws(counts, rounds, seed).select(*PRODUCT_KEY, "star_rating", F.posexplode("draws").alias("round", "w"))
    stats = draws.where(F.col("w") > 0).groupBy("round", *PRODUCT_KEY).agg(
        F.sum("w").cast("long").alias("n_ratings"),
        F.sum(F.col("w") * F.col("star_rating")).cast("long").alias("rating_sum"),
    ).withColumn("avg_rating", F.col("rating_sum") / F.col("n_ratings"))
    priors = stats.groupBy("round").agg((F.sum("rating_sum") / F.sum("n_ratings")).alias("prior"))
    scored = ranking.score_products(stats.join(priors, "round"), F.col("prior"), strength)
    round_winners = ranking.pick_winners(scored, group=("round", "product_category")).select(
        "round", "product_category", F.col("product_parent").alias("w_parent"), F.col("product_title").alias("w_title")
    )
    full = ranking.top_products(reviews, strength).select("product_category", "product_parent", "product_title")
    kept = round_winners.join(full, "product_category").where(
        (F.col("w_parent") == F.col("product_parent")) & (F.col("w_title") == F.col("product_title"))
    )
    per_category = kept.groupBy("product_category").agg(F.countDistinct("round").alias("rounds_won"))
    return (
        full.join(per_category, "product_category", "left")
        .select(
            "product_category",
            "product_parent",
            "product_title",
            F.lit(rounds).alias("rounds"),
            F.coalesce("rounds_won", F.lit(0)).cast("long").alias("rounds_won"),
        )
        .withColumn("stability", F.col("rounds_won") / F.col("rounds"))
    )


def fit_prior_strength(reviews: DataFrame) -> DataFrame:
    """Empirical-Bayes prior strength per category and overall (``product_category`` null).

    Under a normal model, the Bayesian average with strength
    ``c = within-product variance / between-product variance`` is the posterior
    mean of a product's rating. The within variance is pooled over products;
    the between variance is the variance of product means less the part
    explained by sampling noise (method of moments). ``fitted_strength`` is
    null when the product means vary no more than noise would make them.
    """
    rows = ranking.drop_incomplete(reviews)
    r = F.col("star_rating").cast("double")
    products = rows.groupBy(*PRODUCT_KEY).agg(
        F.count("*").alias("n"), F.sum(r).alias("s"), F.sum(r * r).alias("ss")
    ).withColumn("mean", F.col("s") / F.col("n"))
    fitted = products.rollup("product_category").agg(
        F.count("*").alias("n_products"),
        F.sum("n").alias("n_reviews"),
        (F.sum("s") / F.sum("n")).alias("prior_mean"),
        F.try_divide(F.sum(F.col("ss") - F.col("n") * F.col("mean") * F.col("mean")), F.sum(F.col("n") - 1)).alias(
            "within_variance"
        ),
        F.var_samp("mean").alias("_var_means"),
        F.avg(1 / F.col("n")).alias("_inv_n"),
    )
    between = F.col("_var_means") - F.col("within_variance") * F.col("_inv_n")
    return fitted.select(
        "product_category",
        "n_products",
        "n_reviews",
        "prior_mean",
        "within_variance",
        between.alias("between_variance"),
        F.when(between > 0, F.col("within_variance") / between).alias("fitted_strength"),
    )


def sampled_leaders(reviews: DataFrame, fraction: float = 0.1, seed: int = 11, strength: int = ranking.DEFAULT_PRIOR_STRENGTH) -> DataFrame:
    """Category winners from a Bernoulli sample of the reviews: a quick preview of the full ranking."""
    sample = reviews.sample(withReplacement=False, fraction=fraction, seed=seed)
    return ranking.top_products(sample, strength).select(*WINNER_COLUMNS).withColumn("sample_fraction", F.lit(fraction))

