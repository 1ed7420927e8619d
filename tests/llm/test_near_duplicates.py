"""Near-duplicate groups, against the similarity of every pair."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from revscope.llm import near_duplicates


def shingles(text, n):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def expected(docs, n):
    sets = {i: shingles(t, n) for i, t in docs}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for x, i in enumerate(ids):
        for j in ids[x + 1 :]:
            common = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * common >= 80 * (len(sets[i]) + len(sets[j]) - common):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in ids}


def sample(seed):
    rng = random.Random(seed)
    prose = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    texts = []
    for length, copies in ((200, 60), (60, 20), (12, 8), (3, 4), (500, 10)):
        text = prose(length)
        for _ in range(copies):
            copy = list(text)
            for _ in range(rng.randrange(1 + length // 50 * 3)):
                copy[rng.randrange(length)] = f"new{rng.random()}"
            texts.append(" ".join(copy))
            text = copy if rng.random() < 0.2 else text
    texts += [" ".join(prose(rng.randrange(1, 80))) for _ in range(60)]
    texts += texts[:15] + [t.upper() for t in texts[:5]] + [None, None, "", " ", "One", "one", "é É"]
    ids = list(range(-3, len(texts) - 3))
    rng.shuffle(ids)
    return list(zip(ids, texts))


@pytest.mark.parametrize("small_blocks", [False, True])
def test_same_groups_as_all_pairs(spark, monkeypatch, small_blocks):
    if small_blocks:
        monkeypatch.setattr(near_duplicates, "BUCKET_BLOCK", 7)
        monkeypatch.setattr(near_duplicates, "CLUSTER_BLOCK_DOCS", 5)
    docs = sample(3)
    got = near_duplicates.near_duplicate_components(spark.createDataFrame(docs, "doc_id long, text string"), shingle_words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected(docs, 4)


def test_work_grows_with_the_size_of_a_group(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET_BLOCK", 10)
    monkeypatch.setattr(near_duplicates, "CLUSTER_BLOCK_DOCS", 10)
    compare, compared = near_duplicates._compare, []
    monkeypatch.setattr(near_duplicates, "_compare", lambda members, *rest: (compared.append(members.count()), compare(members, *rest))[1])
    work = []
    for n in (60, 240):
        compared.clear()
        docs = [(i, " ".join([f"w{j}" for j in range(200)] + [f"end{i}"])) for i in range(n)]
        got = near_duplicates.near_duplicate_components(spark.createDataFrame(docs, "doc_id long, text string")).collect()
        assert {r.component_id for r in got} == {0} and len(got) == n
        work.append(sum(compared))
    assert work[1] < 5 * work[0]


def test_estimate_is_close_to_the_true_similarity():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(2000)]
    texts = [" ".join(words), " ".join(words[:1700] + [f"x{rng.random()}" for _ in range(300)])]
    batch = pa.RecordBatch.from_arrays([pa.array([1, 2]), pa.array(texts)], ["doc_id", "text"])
    (signed,) = near_duplicates._signer(4)(iter([batch]))
    import numpy as np

    one, other = (np.frombuffer(b, np.uint64) for b in signed["bits"].to_pylist())
    true = len(shingles(texts[0], 4) & shingles(texts[1], 4)) / len(shingles(texts[0], 4) | shingles(texts[1], 4))
    assert abs(near_duplicates.estimate(one, other) - true) < 0.13


def test_dropping_keeps_the_first_and_all_columns(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(2, text, "b"), (1, text + " end", "a"), (None, text, "c"), (3, None, None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, bits string").withColumn("_row", F.lit("kept"))
    assert sorted(r.bits or "" for r in near_duplicates.drop_near_duplicates(docs).collect()) == ["", "", "a"]
    assert {r._row for r in near_duplicates.drop_near_duplicates(docs).collect()} == {"kept"}
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0


def test_rows_delivered_twice_stay_once(spark):
    one, other, third = (" ".join(f"{c}{i}" for i in range(80)) for c in "abc")
    batch = [(1, one), (2, other), (3, None), (None, third), (2, third + " end"), (4, one + " end")]
    docs = spark.createDataFrame(batch + batch, "doc_id long, text string")
    got = near_duplicates.drop_near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.text or "") for r in got) == [(1, one), (2, other), (2, third + " end"), (3, "")]


def test_texts_under_one_id_link_as_one_document(spark):
    one, other = (" ".join(f"{c}{i}" for i in range(80)) for c in "ab")
    rows = [(5, one), (5, other), (5, one), (2, one + " end"), (9, other + " end"), (7, "alone")]
    got = near_duplicates.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(2, 2), (5, 2), (5, 2), (5, 2), (7, 7), (9, 2)]


def test_dropping_saves_texts_where_they_are_read(spark, monkeypatch):
    saved, save = [], near_duplicates.materialize
    monkeypatch.setattr(near_duplicates, "materialize", lambda df: saved.append(df) or save(df))
    near_duplicates.drop_near_duplicates(spark.createDataFrame([(1, "a b c d"), (2, "a b c d")], "doc_id int, text string"))
    assert "Repartition" not in saved[0]._jdf.queryExecution().optimizedPlan().toString()


def test_texts_of_small_clusters_are_not_saved(spark, monkeypatch):
    saved = []
    save = near_duplicates.materialize

    def counted(df):
        result = save(df)
        saved.append(result.count() if "text" in result.columns else 0)
        return result

    monkeypatch.setattr(near_duplicates, "materialize", counted)
    words = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, words), (2, words + " more"), (3, "nothing like the others at all")], "doc_id long, text string")
    found = near_duplicates.near_duplicate_components(docs)
    assert sorted((r.doc_id, r.component_id) for r in found.collect()) == [(1, 1), (2, 1), (3, 3)]
    assert saved and sum(saved) == 0


def shuffled_bytes(spark):
    """Size of each shuffle file that is on disk now."""
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    files = [os.path.join(top, name) for folder in folders for top, _, names in os.walk(folder.getPath()) for name in names]
    return {name: os.path.getsize(name) for name in files if name.endswith(".data")}


def test_only_texts_of_likely_copies_are_shuffled(spark):
    # Random words made up for the test, which hardly compress.
    rng = random.Random(8)
    texts = [" ".join(f"{rng.getrandbits(64):x}" for _ in range(3000)) for _ in range(100)]
    docs = spark.createDataFrame([*enumerate(texts), (100, texts[7] + " end")], "doc_id long, text string")
    before = shuffled_bytes(spark)
    # No table is small enough here to be sent to all tasks for that reason alone.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = near_duplicates.drop_near_duplicates(docs).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    new = sum(size for name, size in shuffled_bytes(spark).items() if name not in before)
    assert sorted(r.doc_id for r in got) == list(range(100))
    assert 0 < new < 0.5 * sum(map(len, texts))


@pytest.mark.parametrize("bitmaps", [1, 512])
def test_rough_join_misses_no_id(spark, monkeypatch, bitmaps):
    monkeypatch.setattr(near_duplicates, "ID_BITMAPS", bitmaps)
    rows = spark.range(-20000, 20000).withColumnRenamed("id", "doc_id")
    ids = rows.where("doc_id % 10 = 0")
    found = near_duplicates._rough_join(rows, "doc_id", ids, "left_semi")
    assert found.join(ids, "doc_id", "left_semi").count() == 4000
    assert found.count() < (10000 if bitmaps == 1 else 4100)
    assert near_duplicates._rough_join(rows, "doc_id", ids, "left_anti").count() == 40000 - found.count()
