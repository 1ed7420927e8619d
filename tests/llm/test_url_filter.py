"""URL verdicts, against plain Python rules and set membership."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from revscope.llm import corpus_jobs, url_filter


def expected(url, rules, blocked):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = match.groups() if match else ("", "")
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    if fits:
        best = max(fits, key=lambda r: len(r.name))
        return host, path, best.name, best.verdict
    labels = host.split(".")
    listed = any(".".join(labels[i:]) in blocked for i in range(len(labels)))
    return host, path, None, "block" if listed else "allow"


ODD = [
    None, "", "no scheme", "://", "http://", "HTTP://WWW.Example.NET/en/x", "http://example.net", "http://example.net/en", "http://notexample.net/en/1",
    "http://a.org/fr/?q=://b.net/", "x://cheap-pills.example.com?/de/", "x://CHEAP-PILLS.example.com/de/#/", "x://a.cheap-pills.example.com/\n/y",
    "http://É.example.com/de/1", "http://.net/", "http://net/", "http://a.b?x#y", "a://b://c.net/",
]


def test_odd_urls(spark):
    pages = spark.createDataFrame(list(enumerate(ODD)) + [(None, "http://a.net/")], "page_id int, url string").withColumn("host", F.lit(1))
    blocked = spark.createDataFrame([("Cheap-Pills.example.com",), (None,), ("",), ("b",)], "domain string")
    got = url_filter.judge_pages(pages, blocked, corpus_jobs.URL_RULES).collect()
    assert len(got) == len(ODD) + 1
    for row in got:
        if row.page_id is not None:
            assert tuple(row)[1:] == expected(ODD[row.page_id], corpus_jobs.URL_RULES, {"cheap-pills.example.com", "b"}), ODD[row.page_id]
    assert url_filter.judge_pages(pages.limit(0), blocked, []).count() == 0


@pytest.mark.parametrize("cascade_keys", [1_000_000, 400])
def test_cascade_is_exact_over_its_universe(spark, monkeypatch, cascade_keys):
    monkeypatch.setattr(url_filter, "CASCADE_KEYS", cascade_keys)
    pages = spark.range(20_000).select(F.col("id").alias("page_id"), F.format_string("http://h%d/x", "id").alias("url"))
    blocked = spark.range(0, 40_000, 17).select(F.format_string("h%d", "id").alias("domain"))
    got = url_filter.judge_pages(pages, blocked, [])
    assert got.where((F.col("verdict") == "block") != (F.col("page_id") % 17 == 0)).count() == 0


def test_job_runs_no_python_and_judges_all_pages(spark, odd_dir):
    got = corpus_jobs.judged_pages(spark, odd_dir)
    assert not re.search("Python|Arrow|Join", got._jdf.queryExecution().executedPlan().toString())
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{odd_dir}/pages.parquet").collect()}
    for row in got.collect():
        assert tuple(row)[1:] == expected(urls[row.page_id], corpus_jobs.URL_RULES, set(corpus_jobs.BLOCKED_DOMAINS))
