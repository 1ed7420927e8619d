"""Word search over documents, by a saved index.

The index holds a row per document and term, sorted by term. A search reads only the
parts of the files that may hold its terms, never the texts. A frequent term is spread
over many files, and its rows are scored where they are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revscope.operators.keywords import SCORE_DECIMALS, term_occurrences
from revscope.sources.tables import write_mode

# How soon further occurrences of a term stop counting, and how much long documents are marked down (BM25).
SATURATION = 1.2
LENGTH_WEIGHT = 0.75


def save_index(terms: DataFrame, key: Sequence[str], path: str, overwrite: bool = False) -> None:
    """Save the index of documents (``key``, ``terms``) under ``path``. Documents without terms count in the totals."""
    lengths = terms.select(*key, F.size("terms").alias("length"))
    rows = term_occurrences(terms, key).select(*key, "term", "n").join(lengths, list(key))
    rows.repartitionByRange("term", *key).sortWithinPartitions("term", *key).write.mode(write_mode(overwrite)).parquet(f"{path}/occurrences")
    totals = lengths.agg(F.count("*").alias("n_docs"), F.avg("length").alias("mean_length"))
    totals.write.mode(write_mode(overwrite)).parquet(f"{path}/totals")


def search_index(spark: SparkSession, path: str, searches: DataFrame, key: Sequence[str], top: int = 10) -> DataFrame:
    """The ``top`` best documents for each row of ``searches`` (``search``, ``terms``), best first, by BM25.

    Each term of a search counts once. Scores are compared at nine decimals, ties go to the smaller
    ``key``. Documents with none of the terms are not returned.
    """
    wanted = searches.select("search", F.explode("terms").alias("term")).distinct()
    # The searches are an argument, so their terms are few. As values they reach the scan.
    words = [r.term for r in wanted.select("term").distinct().collect()]
    found = spark.read.parquet(f"{path}/occurrences").where(F.col("term").isin(words))
    totals = spark.read.parquet(f"{path}/totals")
    n_docs, mean_length = totals.select("n_docs").scalar(), totals.select("mean_length").scalar()
    n_with = F.col("n_with")
    weights = found.groupBy("term").agg(F.count("*").alias("n_with"))
    weights = weights.select("term", F.log(1 + (n_docs - n_with + 0.5) / (n_with + 0.5)).alias("weight"))
    marked_down = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / mean_length)
    part = F.col("weight") * (SATURATION + 1) * F.col("n") / (F.col("n") + marked_down)
    scored = found.join(wanted.join(weights, "term"), "term").groupBy("search", *key).agg(F.sum(part).alias("score"))
    best = Window.partitionBy("search").orderBy(F.round("score", SCORE_DECIMALS).desc(), *key)
    ranked = scored.withColumn("position", F.row_number().over(best)).where(F.col("position") <= top)
    return ranked.select("search", "position", *key, "score")
