"""Learnt quality scores: held-out accuracy and defined results for odd input."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from revscope.llm import corpus_jobs, quality_ranking


def test_held_out_accuracy(spark, sf001_dir):
    scored = corpus_jobs.document_quality(spark, sf001_dir)
    labels = spark.read.parquet(f"{sf001_dir}/labels.parquet")
    rows = scored.join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95
    assert scored.where("score is null or score < 0 or score > 1 or (score >= 0.5) != (predicted = 1)").count() == 0


def test_preferences_recover_the_better_side():
    rng = np.random.default_rng(3)
    better, worse = rng.normal(1, 1, (500, 2)), rng.normal(0, 1, (500, 2))
    weights = quality_ranking.fit_preferences(better, worse)
    assert (better @ weights).mean() > (worse @ weights).mean() and abs(weights[0] - weights[1]) < 0.4


def test_odd_texts_and_missing_labels(spark):
    texts = [None, "", " ", "word", "||| ||| |||", "é" * 5000, "word " * 100_000]
    assert np.isfinite(quality_ranking.measures(pa.array(texts))).all()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, score string")
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id int, quality int")
    model = quality_ranking.train_quality_model(docs, none)
    assert quality_ranking.keep_good_documents(docs, model).count() == len(texts)
    assert quality_ranking.keep_good_documents(docs.limit(0), model).columns == docs.columns


def test_every_labelled_document_counts(spark):
    rows = spark.range(40_000).selectExpr("id", "substring(sha2(cast(id as string), 512), 1, cast(20 + id % 100 as int)) as text")
    marks = rows.selectExpr("id", "int(length(text) + hash(id) % 60 > 70) as quality")
    model = quality_ranking.train_quality_model(rows, marks, "id")
    below = quality_ranking.score_quality(rows, model).where("score < 0.5").count()
    # As many documents lie below the cut as are marked bad, up to equal texts at the cut.
    assert abs(below - marks.where("quality = 0").count()) < 10


def test_a_rare_class_meets_all_others(spark):
    rows = spark.range(20_000).selectExpr("id", "if(id = 7, '||| ### |||', concat('plain words ', id % 50)) as text", "int(id != 7) as quality")
    model = quality_ranking.train_quality_model(rows, rows, "id")
    assert [r.doc.id for r in quality_ranking.score_quality(rows, model).where("score < 0.5").collect()] == [7]


def test_texts_are_measured_before_the_join_with_labels(spark, monkeypatch):
    saved = []
    monkeypatch.setattr(quality_ranking, "materialize", lambda df: saved.append(df) or df)
    docs = spark.createDataFrame([(1, "a b"), (2, "|| ##"), (None, "c")], "doc_id int, text string")
    quality_ranking.train_quality_model(docs, spark.createDataFrame([(1, 1), (2, 0), (None, 1)], "doc_id int, quality int"))
    plan = saved[0]._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("Join") < plan.index("MapInArrow")


def test_measuring_many_texts_takes_little_memory():
    text = pa.array(["Some plain words, 12 of them. " * 40] * 7000)
    tracemalloc.start()
    quality_ranking.measures(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80 << 20
