"""Streaming jobs over review files as they land.

Each job reads a landing folder as a stream, processes everything available
(``availableNow``), commits its progress to a checkpoint under ``work_dir``
and returns its current result. Running a job again with the same
``work_dir`` resumes: already processed files are skipped, and results equal
those of one run over all files.

State lives where Spark can recover it: running aggregates in the streaming
state store of the query's checkpoint, and per-batch outputs in folders that a
replayed batch overwrites and snapshots that fold them (see :mod:`revscope.streaming.changelog`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.functions.scoring import DEFAULT_MIN_AVERAGE, DEFAULT_PRIOR_STRENGTH
from revscope.operators import keywords as kw
from revscope.operators import ranking
from revscope.operators.quality import latest_versions
from revscope.sources.review_files import parse_raw_lines, parse_typed_lines
from revscope.sources.schema import COMPLETE_COLUMNS, PRODUCT_KEY
from revscope.streaming.changelog import (
    MergedTable,
    batch_writer,
    has_run,
    newest_batch,
    newest_per_key,
    read_batches,
    run_available,
    run_batches,
    sum_per_key,
)
from revscope.streaming.sources import review_line_stream, review_row_stream

# A changed rating counts as a correction for this long.
CORRECTION_DAYS = 7
# Rows may arrive this much after later ones; state older than that is dropped.
DISORDER = "1 day"
# A day closes this many days after it starts: rows received later are late.
DAY_CLOSES_AFTER_DAYS = 3


def _path(work_dir: str, name: str) -> str:
    return f"{work_dir.rstrip('/')}/{name}"


def _append_to_table(rows: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Append everything available now to a Parquet table, exactly once, and return the table."""
    spark = rows.sparkSession
    run_available(rows.writeStream.format("parquet").option("path", table).outputMode("append"), checkpoint)
    return spark.read.schema(rows.schema).parquet(table) if has_run(spark, checkpoint) else spark.createDataFrame([], rows.schema)


def ingest_review_files(spark: SparkSession, landing_dir: str, work_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Append the typed rows of each landed export file to the review table, exactly once.

    Uses Spark's Parquet file sink, whose commit log in the table folder and
    the query checkpoint together guarantee that every landed file's rows are
    written once, also across restarts.
    """
    lines = review_line_stream(spark, landing_dir, files_per_batch)
    typed = parse_typed_lines(lines)
    table = _path(work_dir, "reviews")
    return _append_to_table(typed, table, _path(work_dir, "checkpoints/ingest"))


def _running_product_stats(stream: DataFrame, required: list[str]) -> DataFrame:
    rows = ranking.drop_incomplete(stream, required)
    return rows.groupBy(*PRODUCT_KEY).agg(
        F.count("star_rating").alias("n_ratings"), F.sum("star_rating").cast("long").alias("rating_sum")
    )


def product_stats(spark: SparkSession, landing_dir: str, work_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Running rating count, sum and mean of every product, kept in the streaming state store.

    No watermark is set, so no row is ever dropped for arriving late. Each
    micro-batch merges the products it changed (update mode) into the table.
    """
    stream = review_row_stream(spark, landing_dir, files_per_batch)
    stats = _running_product_stats(stream, ["product_parent", "product_category", "product_title", "star_rating"])
    table = MergedTable(spark, _path(work_dir, "product_stats"), newest_per_key(PRODUCT_KEY))
    run_batches(stats, table.add, _path(work_dir, "checkpoints/product_stats"), "update")
    return table.current().withColumn("avg_rating", F.col("rating_sum") / F.col("n_ratings"))


def top_products(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str,
    files_per_batch: int | None = None,
    strength: int = DEFAULT_PRIOR_STRENGTH,
) -> DataFrame:
    """Global-prior category winners, recomputed after every micro-batch from the running product statistics.

    The prior moves with every batch, so every product's score can change;
    after each batch the winners of all rows seen so far are written as that
    batch's snapshot, and the newest snapshot is returned.
    """
    stream = review_row_stream(spark, landing_dir, files_per_batch)
    stats = _running_product_stats(stream, COMPLETE_COLUMNS)
    table = MergedTable(spark, _path(work_dir, "complete_product_stats"), newest_per_key(PRODUCT_KEY))
    winners_log = _path(work_dir, "winners")
    write_winners = batch_writer(winners_log)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        table.add(batch, batch_id)
        current = table.current(batch_id).withColumn("avg_rating", F.col("rating_sum") / F.col("n_ratings"))
        scored = ranking.score_products(current, ranking.pooled_mean(current), strength)
        write_winners(ranking.pick_winners(scored).select(*ranking.WINNER_COLUMNS), batch_id)

    run_batches(stats, refresh, _path(work_dir, "checkpoints/top_products"), "update")
    return newest_batch(spark, winners_log, table.last_batch())


def file_winners(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str,
    files_per_batch: int | None = None,
    strength: int = DEFAULT_PRIOR_STRENGTH,
    min_average: float = DEFAULT_MIN_AVERAGE,
) -> DataFrame:
    """Per-file winners, emitted once for each export file as soon as it has landed.

    Files land whole, so every file is ranked from its own rows within the
    micro-batch that brings it; a replayed batch rewrites the same output.
    """
    stream = review_row_stream(spark, landing_dir, files_per_batch)
    out = _path(work_dir, "file_winners")
    write = batch_writer(out)

    def rank_files(batch: DataFrame, batch_id: int) -> None:
        write(ranking.top_products_per_file(batch, strength, min_average), batch_id)

    run_batches(stream, rank_files, _path(work_dir, "checkpoints/file_winners"))
    return read_batches(spark, out).drop("batch")


def on_time(ingested_at: Column, review_date: Column, close_after_days: int = DAY_CLOSES_AFTER_DAYS) -> Column:
    """A row is on time when received before midnight UTC starting ``review_date + close_after_days``."""
    closes = (F.unix_date(review_date) + F.lit(close_after_days)).cast("long") * F.lit(86_400_000_000)
    return F.unix_micros(ingested_at) < closes


def daily_category_ratings(spark: SparkSession, landing_dir: str, work_dir: str, files_per_batch: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Daily counts and mean rating per category from on-time rows; late rows go to a side table.

    A day closes two days after it ends. Whether a row is on time depends
    only on the row (its review date and when it was received), so rows that
    arrive after their day has closed never touch the daily figures: they are
    appended unchanged to the side table by the same micro-batch. Returns
    ``(daily, late)``.
    """
    stream = review_row_stream(spark, landing_dir, files_per_batch)
    counted = stream.where(
        F.col("product_category").isNotNull() & F.col("star_rating").isNotNull() & F.col("review_date").isNotNull()
    ).withColumn("_on_time", on_time(F.col("ingested_at"), F.col("review_date")))
    table = MergedTable(spark, _path(work_dir, "daily_ratings"), sum_per_key(["product_category", "review_date"]))
    late_out = _path(work_dir, "late_rows")
    write_late = batch_writer(late_out)

    def route(batch: DataFrame, batch_id: int) -> None:
        # Both outputs read the batch, so it is kept while they are written.
        batch.persist()
        write_late(batch.where(~F.col("_on_time")).drop("_on_time"), batch_id)
        daily = batch.where(F.col("_on_time")).groupBy("product_category", "review_date").agg(
            F.count("*").alias("n_reviews"), F.sum("star_rating").cast("long").alias("rating_sum")
        )
        table.add(daily, batch_id)
        batch.unpersist()

    run_batches(counted, route, _path(work_dir, "checkpoints/daily_category_ratings"))
    daily = table.current().withColumn("mean_rating", F.col("rating_sum") / F.col("n_reviews"))
    return daily, read_batches(spark, late_out).drop("batch")


def latest_review_versions(spark: SparkSession, landing_dir: str, work_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Keyed review table: each arriving delivery is merged by review id, a later delivery replacing an earlier one.

    The later delivery is the one with the greatest received time, then file name. That
    rule does not depend on order, so replays and restarts change nothing.
    """
    stream = review_row_stream(spark, landing_dir, files_per_batch)
    table = MergedTable(spark, _path(work_dir, "review_versions"), latest_versions)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.add(latest_versions(batch), batch_id)

    run_batches(stream, merge, _path(work_dir, "checkpoints/latest_review_versions"))
    return table.current()


def corrected_reviews(spark: SparkSession, landing_dir: str, work_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Each review with every changed rating received within seven days after it, reported once.

    The stream is joined with itself by review id. Watermarks on the received time let Spark drop
    ratings that can no longer be corrected, so state holds about a week of rows. Repeated rows are
    dropped before the join. Rows without id or rating, or received over a day late, take no part.
    """

    def ratings(at: str, rating: str) -> DataFrame:
        rows = review_row_stream(spark, landing_dir, files_per_batch).where("review_id is not null and star_rating is not null")
        rows = rows.select("review_id", F.col("ingested_at").alias(at), F.col("star_rating").alias(rating))
        return rows.withWatermark(at, DISORDER).dropDuplicates()

    old = ratings("rated_at", "old_rating")
    new = ratings("corrected_at", "new_rating").withColumnRenamed("review_id", "corrected_id")
    within = (F.col("corrected_at") > F.col("rated_at")) & (F.col("corrected_at") <= F.col("rated_at") + F.expr(f"INTERVAL {CORRECTION_DAYS * 24} HOURS"))
    pairs = old.join(new, (F.col("review_id") == F.col("corrected_id")) & within & (F.col("old_rating") != F.col("new_rating")))
    pairs = pairs.select("review_id", "rated_at", "old_rating", "corrected_at", "new_rating")
    return _append_to_table(pairs, _path(work_dir, "corrected_reviews"), _path(work_dir, "checkpoints/corrected_reviews"))


def keyword_votes(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str,
    lexicon: DataFrame,
    stop_words: DataFrame,
    files_per_batch: int | None = None,
    settings: kw.KeywordSettings = kw.KeywordSettings(),
) -> DataFrame:
    """Keyword votes over review lines that keep landing, equal to the batch job over all lines so far.

    Each micro-batch tokenizes only its new lines and stores their terms
    (per-document state) and their term counts (per-term state). The
    vocabulary, ``N`` and idf depend on every document, so the votes are
    derived from the stored state after the available files are processed.
    """
    key = ["file_name", "line_no"]
    stream = review_line_stream(spark, landing_dir, files_per_batch)
    terms_log = _path(work_dir, "document_terms")
    write_terms = batch_writer(terms_log)
    stats_table = MergedTable(spark, _path(work_dir, "term_counts"), sum_per_key(["term"]))

    def tokenize(batch: DataFrame, batch_id: int) -> None:
        docs = parse_raw_lines(batch)
        terms = kw.document_terms(docs, key, lexicon, stop_words, carry=["review_id"])
        write_terms(terms, batch_id)
        saved = batch.sparkSession.read.parquet(f"{terms_log}/batch={batch_id}")
        stats_table.add(kw.corpus_term_stats(saved), batch_id)

    run_batches(stream, tokenize, _path(work_dir, "checkpoints/keyword_votes"))
    terms = read_batches(spark, terms_log).drop("batch")
    vocabulary = kw.build_vocabulary(stats_table.current(), settings.min_count, settings.min_docs)
    encoded = kw.encode_documents(terms, vocabulary, key)
    _, votes = kw.votes_from_encoded(encoded, vocabulary, kw.document_counts(terms), key, terms_per_doc=settings.terms_per_doc)
    return votes

