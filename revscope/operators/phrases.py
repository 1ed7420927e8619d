"""Keyword phrases: terms that follow each other far more often than chance explains.

A run of two or three terms is split into a beginning and an end. The log-likelihood
ratio compares how often the two meet with how often they would if they were
independent; a phrase is as strong as its weakest split. All counts come from one
grouping of short rows, made from each document's terms and combined within each task,
so common words cost no more than rare ones and no task holds the phrases of each document.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.operators.keywords import count_items
from revscope.session import materialize

LENGTHS = (2, 3)
MIN_DOCS = 50
# The ratio that chance exceeds once in a thousand times.
MIN_SCORE = 10.83


def _known_terms(terms: DataFrame, vocabulary: DataFrame, key: Sequence[str]) -> DataFrame:
    """Each document's terms in order, with null in place of those outside the vocabulary."""
    known = vocabulary.select("term", F.col("term").alias("known"))
    rows = terms.select(*key, F.posexplode("terms").alias("pos", "term")).join(known, "term", "left")
    grouped = rows.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("pos", "known"))).alias("terms"))
    return grouped.select(*key, F.transform("terms", lambda t: t["known"]).alias("terms"))


def _run_parts(known: DataFrame) -> DataFrame:
    """For each document, an array with every run's whole text, beginnings and ends, where all terms are known.

    Each text follows the run's length and the kind of part, as in ``2 whole good book``.
    """
    longest = max(LENGTHS)
    # The terms that follow stand next to each term; beyond the end they are null, as unknown terms are.
    following = F.arrays_zip(*[F.slice("terms", i + 1, F.greatest(F.size("terms"), F.lit(1))).alias(f"t{i}") for i in range(longest)])
    place = lambda i: F.size("terms") - i

    def part(n: int, kind: str, first: int, end: int) -> Column:
        def text(run: Column, i: Column) -> Column:
            words = F.concat(F.lit(f"{n} {kind}"), *[x for j in range(first, end) for x in (F.lit(" "), run[f"t{j}"])])
            return F.when(place(i) >= n, words)

        return F.array_compact(F.transform(following, text))

    parts = []
    for n in LENGTHS:
        parts.append(part(n, "whole", 0, n))
        for cut in range(1, n):
            parts += [part(n, "beginning", 0, cut), part(n, "end", cut, n)]
    return known.select(F.concat(*parts).alias("parts"))


def _log_likelihood(both: Column, beginning: Column, end: Column, total: Column) -> Column:
    """Twice the sum of count * ln(count / expected) over the four ways in which beginning and end occur."""
    both, beginning, end, total = (c.cast("double") for c in (both, beginning, end, total))
    cells = [
        (both, beginning * end),
        (beginning - both, beginning * (total - end)),
        (end - both, (total - beginning) * end),
        (total - beginning - end + both, (total - beginning) * (total - end)),
    ]
    terms = [F.when(count > 0, count * F.ln(count * total / product)).otherwise(0.0) for count, product in cells]
    return F.when(both * total > beginning * end, 2 * reduce(lambda a, b: a + b, terms)).otherwise(0.0)


def keyword_phrases(terms: DataFrame, vocabulary: DataFrame, key: Sequence[str], min_docs: int = MIN_DOCS, min_score: float = MIN_SCORE) -> DataFrame:
    """Phrases of two and three successive vocabulary terms that chance does not explain.

    ``terms`` has a row per document with its terms in order. Returns phrase, n_terms, n_occurrences, n_docs,
    score and weight (its documents over the most of any phrase returned). A phrase needs ``min_docs``
    documents and a score of ``min_score``. Runs may overlap.
    """
    counts = count_items(_run_parts(_known_terms(terms, vocabulary, key)), "parts", "text")
    fields = F.split("text", " ", 3)
    counts = materialize(counts.select(fields[0].cast("int").alias("n_terms"), fields[1].alias("part"), fields[2].alias("phrase"), "n", "n_docs"))

    size = F.size("terms")
    runs = terms.select(F.inline(F.array(*[F.struct(F.lit(n).alias("n_terms"), F.greatest(size - n + 1, F.lit(0)).alias("n")) for n in LENGTHS])))
    totals = runs.groupBy("n_terms").agg(F.sum("n").alias("total"))

    found = counts.where((F.col("part") == "whole") & (F.col("n_docs") >= min_docs)).drop("part").join(totals, "n_terms")
    words = F.split("phrase", " ")
    cut = F.explode(F.sequence(F.lit(1), F.col("n_terms") - 1)).alias("cut")
    splits = found.select("*", cut).select(
        "*",
        F.array_join(F.slice(words, F.lit(1), F.col("cut")), " ").alias("beginning"),
        F.array_join(F.slice(words, F.col("cut") + 1, F.col("n_terms")), " ").alias("end"),
    )
    for part in ("beginning", "end"):
        side = counts.where(F.col("part") == part).select("n_terms", F.col("phrase").alias(part), F.col("n").alias(f"n_{part}"))
        splits = splits.join(side, ["n_terms", part])
    score = _log_likelihood(F.col("n"), F.col("n_beginning"), F.col("n_end"), F.col("total"))
    scored = splits.groupBy("phrase", "n_terms", F.col("n").alias("n_occurrences"), "n_docs").agg(F.min(score).alias("score"))
    kept = materialize(scored.where(F.col("score") >= min_score))
    return kept.withColumn("weight", F.col("n_docs") / kept.select(F.max("n_docs")).scalar())
