"""Streaming jobs over landing files built by the tests: results equal the batch jobs, restarts resume."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from revscope.operators import keywords as kw
from revscope.operators import ranking
from revscope.operators.quality import latest_versions
from revscope.plans import keyword_queries, ranking_sql, review_queries
from revscope.streaming import jobs, streaming_sql
from revscope.streaming.changelog import MergedTable, newest_per_key, sum_per_key
from tests.helpers import assert_matches_sql, assert_same, duck


def land(df, landing, parts, chunk):
    tagged = df.withColumn("_c", chunk)
    for i in parts:
        tagged.where(F.col("_c") == i).drop("_c").coalesce(1).write.mode("append").parquet(landing)


def whole_files(n):
    return F.pmod(F.hash("file_name"), F.lit(n))


def in_time_order(n):
    return F.least(F.floor((F.year("ingested_at") - 2005) / 14 * n), F.lit(n - 1)).cast("int")


@pytest.fixture(scope="module")
def reviews(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/reviews.parquet")


def two_runs(df, chunk, scratch, run):
    landing = f"{scratch}/landing"
    land(df, landing, [0, 1], chunk)
    run(landing, scratch)
    land(df, landing, [2, 3], chunk)
    return run(landing, scratch)


def test_product_stats_stream(spark, reviews, odd_dir, scratch):
    got = two_runs(reviews, in_time_order(4), scratch, lambda l, w: jobs.product_stats(spark, l, w, 1))
    got = got.select("product_parent", "product_category", "product_title", "n_ratings", "rating_sum", "avg_rating")
    assert_matches_sql(got, odd_dir, ranking_sql.PRODUCT_RATING_STATS_SQL)


def test_top_products_stream(spark, reviews, odd_dir, scratch):
    got = two_runs(reviews, in_time_order(4), scratch, lambda l, w: jobs.top_products(spark, l, w, 1))
    assert_matches_sql(got, odd_dir, ranking_sql.TOP_PRODUCTS_GLOBAL_PRIOR_SQL)


def test_file_winners_stream(spark, reviews, odd_dir, scratch):
    got = two_runs(reviews, whole_files(4), scratch, lambda l, w: jobs.file_winners(spark, l, w, 1))
    assert_matches_sql(got, odd_dir, ranking_sql.TOP_PRODUCTS_FILE_PRIOR_SQL)


def test_daily_ratings_stream_routes_late_rows(spark, reviews, odd_dir, scratch):
    daily, late = two_runs(reviews, in_time_order(4), scratch, lambda l, w: jobs.daily_category_ratings(spark, l, w, 1))
    assert_matches_sql(daily, odd_dir, streaming_sql.DAILY_CATEGORY_RATINGS_SQL)
    counted = reviews.where("product_category IS NOT NULL AND star_rating IS NOT NULL AND review_date IS NOT NULL")
    assert late.count() + daily.agg(F.sum("n_reviews")).first()[0] == counted.count()
    assert late.columns == reviews.columns


def test_latest_versions_stream(spark, reviews, scratch):
    got = two_runs(reviews, in_time_order(4), scratch, lambda l, w: jobs.latest_review_versions(spark, l, w, 1))
    assert_same(got.toPandas(), latest_versions(reviews).toPandas())


def test_ingest_loads_every_file_once(spark, odd_dir, scratch):
    lines = spark.read.parquet(f"{odd_dir}/review_lines.parquet")
    got = two_runs(lines, whole_files(4), scratch, lambda l, w: jobs.ingest_review_files(spark, l, w, 1))
    want = review_queries.load_review_files(spark, odd_dir, output=f"{scratch}/batch_table")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    again = jobs.ingest_review_files(spark, f"{scratch}/landing", scratch, 1)
    assert again.count() == want.count()


def test_keyword_votes_stream_equals_batch(spark, odd_dir, scratch):
    lines = spark.read.parquet(f"{odd_dir}/review_lines.parquet")
    lexicon, stops = keyword_queries.language_tables(spark, odd_dir)
    settings = kw.KeywordSettings(min_count=20, min_docs=5)
    got = two_runs(lines, whole_files(4), scratch, lambda l, w: jobs.keyword_votes(spark, l, w, lexicon, stops, 1, settings))
    want = keyword_queries.line_keywords(spark, odd_dir, settings).votes()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_merged_table_compacts_and_replays(spark, scratch):
    table = MergedTable(spark, f"{scratch}/table", sum_per_key(["k"]), every=3)
    batch = lambda i: spark.createDataFrame([("a", i), (f"b{i % 2}", 1)], "k string, n long")
    for i in range(8):
        table.add(batch(i), i)
        if i in (2, 5, 7):
            table.add(batch(i), i)
    assert {r.k: r.n for r in table.current().collect()} == {"a": 28, "b0": 4, "b1": 4}
    assert table.last_batch() == 7
    # Only the newest snapshot and the batches after it are read.
    folders = {f.rsplit("/", 2)[1] for f in table._rows(7, 5).inputFiles()}
    assert folders == {"snapshot-5", "batch-6", "batch-7"}


def test_merged_table_keeps_the_newest_value(spark, scratch):
    table = MergedTable(spark, f"{scratch}/table", newest_per_key(["k"]), every=2)
    for i in range(5):
        table.add(spark.createDataFrame([("a", i)] + [("old", 9)] * (i == 0), "k string, n int"), i)
    assert {r.k: r.n for r in table.current().collect()} == {"a": 4, "old": 9}


def test_corrected_reviews_stream(spark, reviews, scratch):
    # Made-up deliveries of one review: changed at once, after exactly seven days, a microsecond later, and repeated.
    times = ["2015-03-01 10:00:00", "2015-03-01 10:00:00", "2015-03-08 10:00:00", "2015-03-08 10:00:00.000001", "2015-03-08 10:00:00", "2016-01-01 00:00:00"]
    made = spark.createDataFrame([("changed", t, r) for t, r in zip(times, [1, 5, 3, 1, 3, 2])], "review_id string, t string, star_rating int")
    made = made.select("review_id", "star_rating", F.col("t").cast("timestamp").alias("ingested_at"))
    rows = reviews.unionByName(made, allowMissingColumns=True)
    rows.write.parquet(f"{scratch}/reviews.parquet/part")
    chunk = F.when(F.col("ingested_at") < "2015-03-05", 0).when(F.col("ingested_at") < "2015-03-08 10:00:00.000001", 1).when(F.col("ingested_at") < "2015-06-01", 2).otherwise(3)
    got = two_runs(rows, chunk, scratch, lambda l, w: jobs.corrected_reviews(spark, l, w, 1)).toPandas()
    want = duck(scratch, streaming_sql.CORRECTED_REVIEWS_SQL.replace("reviews ", f"'{scratch}/reviews.parquet/part/*.parquet' "))
    assert (want.review_id == "changed").sum() == 3
    assert_same(got, want)


@pytest.mark.parametrize("name", ["ingest_review_files", "product_stats", "top_products", "file_winners", "daily_category_ratings", "latest_review_versions", "corrected_reviews", "keyword_votes"])
def test_nothing_landed_yet(spark, odd_dir, reviews, scratch, name):
    tables = [spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("lemma_lexicon", "stop_words")] if name == "keyword_votes" else []
    landing = f"{scratch}/landing"
    os.mkdir(landing)
    got = getattr(jobs, name)(spark, landing, scratch, *tables)
    for table in got if isinstance(got, tuple) else [got]:
        assert table.columns and table.count() == 0
    if name == "product_stats":
        reviews.write.mode("append").parquet(landing)
        assert_matches_sql(jobs.product_stats(spark, landing, scratch).select("product_parent", "product_category", "product_title", "n_ratings", "rating_sum", "avg_rating"), odd_dir, ranking_sql.PRODUCT_RATING_STATS_SQL)
