"""Corpus jobs over the tables of a data folder, one function of (spark, data_dir) each.

They apply the operators of this subpackage to the whole ``documents``, ``pages``
or ``embeddings`` table and return one compact row per document, page or hit.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.llm import benchmark_leaks, bpe, exact_search, licence_scan, near_duplicates, quality_ranking, repeated_passages, secrets, url_filter, vector_search
from revscope.llm.token_files import TokenFiles
from revscope.llm.url_filter import Rule
from revscope.session import run_folder, share_package
from revscope.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
END_ID = 2
# The values that tell one version of a document from another.
DOCUMENT_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
# Path rules for pages; the longest that fits decides.
URL_RULES = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]
# Sites of advertising, gambling and the like, whose pages are not wanted in a corpus.
BLOCKED_DOMAINS = [
    f"{site}.example.{end}"
    for site in ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")
    for end in ("com", "net", "org")
]


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of a data folder, for jobs whose tasks run this package's Python code."""
    share_package(spark)
    return read_table(spark, data_dir, name)


def read_vocabulary(folder: str | None = None) -> str:
    """The vocabulary file of the token jobs, from ``folder`` or else the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of ten words or more from ``benchmark``, and of which items."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    found = benchmark_leaks.find_benchmark_matches(docs, corpus_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_compact("items"))
    n_hit = benchmark_leaks.hit_words("matches")
    return found.select(
        "doc.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat a passage of 13 words or more of an earlier document, and a digest of the rest."""
    kept = repeated_passages.remove_repeated_passages(corpus_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document is in, by sets of four-word shingles, and the one that stays."""
    found = near_duplicates.near_duplicate_components(corpus_table(spark, data_dir, "documents"), shingle_words=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to files, then look each document up and read it back."""
    docs = corpus_table(spark, data_dir, "documents")
    files = TokenFiles.write(docs, run_folder(spark, "token-files"), read_vocabulary(), END_ID)
    return files.read(docs.select("doc_id").distinct()).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and a digest of the text they decode to."""
    vocabulary = read_vocabulary()
    encoded = bpe.encode_texts(corpus_table(spark, data_dir, "documents"), vocabulary)
    decoded = bpe.decode_ids(encoded.select("doc.doc_id", "ids"), vocabulary)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document: how many of each pattern, a digest of the pattern matches, and all places found."""
    docs = corpus_table(spark, data_dir, "documents")
    found = secrets.find_secrets(docs, secrets.train_on_documents(docs))
    by_pattern = F.filter("secrets", lambda s: s.kind != secrets.LEARNT)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select(
        "doc.doc_id",
        *[count(kind) for kind, *_ in secrets.PATTERNS],
        F.sha2(places(by_pattern), 256).alias("base_sha256"),
        places("secrets").alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, learnt without the labels of the held-out third."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = quality_ranking.train_quality_model(docs, corpus_table(spark, data_dir, "labels").where(~held_out))
    scored = quality_ranking.score_quality(docs, model).select("doc.doc_id", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    vectors = corpus_table(spark, data_dir, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), neighbours=20)


def exact_embedding_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth embedding with all others."""
    vectors = corpus_table(spark, data_dir, "embeddings")
    return exact_search.exact_top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path and verdict of each page, by ``URL_RULES`` and then by ``BLOCKED_DOMAINS``."""
    blocked = spark.range(1).select(F.explode(F.array(*map(F.lit, BLOCKED_DOMAINS))).alias("domain"))
    return url_filter.judge_pages(corpus_table(spark, data_dir, "pages"), blocked, URL_RULES)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document is under or holds the text of, comma-joined."""
    found = licence_scan.scan_licences(corpus_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.array_join("licences", ",").alias("licences"), F.size("licences").alias("n_licences"))
