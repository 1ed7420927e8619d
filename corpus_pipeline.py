"""Preparing a document table for language-model training, stage by stage.

Each stage takes ``(spark, docs, data_dir)``, where ``docs`` has the columns of the
``documents`` table, and returns what is left of it. Every stage's result is saved
as Parquet before the next one reads it, so an interrupted run loses one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.llm import benchmark_leaks, bpe, near_duplicates, quality_ranking, secrets
from revscope.llm.corpus_jobs import corpus_table, read_vocabulary
from revscope.session import run_folder
from revscope.sources.tables import save_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model, learnt from ``labels``, scores below one half."""
    model = quality_ranking.train_quality_model(docs, corpus_table(spark, data_dir, "labels"))
    return quality_ranking.keep_good_documents(docs, model)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of exact and near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of ``benchmark``."""
    return benchmark_leaks.drop_contaminated(docs, corpus_table(spark, data_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in texts by a mark; ``n_chars`` follows the new text."""
    clean = secrets.redact_secrets(docs, secrets.train_on_documents(docs))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document: doc_id, source, lang, n_tokens and ids (unsigned 32-bit, little-endian)."""
    encoded = bpe.encode_texts(docs, read_vocabulary())
    return encoded.select("doc.doc_id", "doc.source", "doc.lang", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, saving each result in a fresh folder of this run."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = corpus_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = save_table(stage(spark, docs, data_dir), f"{folder}/stage-{number}")
    return docs
