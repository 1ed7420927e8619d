"""Grouping documents by what they talk about, from their terms alone.

Terms are weighted by TF-IDF and each document is scaled to length one, so that
long and short reviews count alike; k-means on these vectors gives the topics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizer, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_TOPICS = 20
VOCABULARY = 5_000
# Share of documents beyond which a term says nothing about the topic.
MAX_SHARE = 0.5


def assign_topics(terms: DataFrame, key: Sequence[str], topics: int = MAX_TOPICS, seed: int = 1) -> DataFrame:
    """The topic, from 0 to ``topics`` - 1, of each document with a column ``terms``; null for documents without terms.

    Documents whose terms are all outside the vocabulary go to the topic nearest to an empty text.
    """
    filled = terms.where(F.size("terms") > 0)
    if filled.isEmpty():
        return terms.select(*key, F.lit(None).cast("int").alias("topic"))
    model = Pipeline(
        stages=[
            CountVectorizer(inputCol="terms", outputCol="counts", vocabSize=VOCABULARY, maxDF=MAX_SHARE, binary=True),
            IDF(inputCol="counts", outputCol="weighted"),
            Normalizer(inputCol="weighted", outputCol="scaled"),
            KMeans(featuresCol="scaled", predictionCol="topic", k=topics, seed=seed, maxIter=30),
        ]
    ).fit(filled)
    found = model.transform(filled).select(*key, "topic")
    return terms.select(*key).join(found, list(key), "left")


def leading_terms(terms: DataFrame, assigned: DataFrame, key: Sequence[str], per_topic: int = 15) -> DataFrame:
    """Each topic's leading terms those that many of its documents use and few others."""
    rows = terms.join(assigned.where("topic is not null"), list(key)).select("topic", F.explode(F.array_distinct("terms")).alias("term"))
    counts = rows.groupBy("topic", "term").agg(F.count("*").alias("n_docs"))
    everywhere = counts.groupBy("term").agg(F.sum("n_docs").alias("n_all"))
    weight = F.col("n_docs") * F.col("n_docs") / F.col("n_all")
    order = Window.partitionBy("topic").orderBy(weight.desc(), "term")
    ranked = counts.join(everywhere, "term").withColumn("position", F.row_number().over(order))
    return ranked.where(F.col("position") <= per_topic).select("topic", "position", "term", "n_docs")
