"""Benchmark passages in documents, against a direct comparison of every window."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc

import pyarrow as pa

from revscope.llm import benchmark_leaks, corpus_jobs

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def expected(text, items, size=10):
    """(n_words, n_hit, ids) by comparing each window of each item at every place."""
    doc, hit, ids = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        n = min(len(w), size)
        for i in range(len(w) - n + 1 if w else 0):
            for j in range(len(doc) - n + 1):
                if doc[j : j + n] == w[i : i + n]:
                    hit.update(range(j, j + n))
                    ids.add(str(item_id))
    return len(doc), len(hit), sorted(ids)


def sample(seed):
    rng = random.Random(seed)
    pool = ["The", "the", "of", "é", "ß9", "a", "b", "c"]
    items = [(i, " ".join(rng.choice(pool) for _ in range(rng.choice([1, 4, 9, 10, 11, 14, 25])))) for i in range(2, 25)]
    items += [(100, None), (101, ""), (102, "--"), (103, "zz")]
    docs = []
    for i in range(60):
        parts = [rng.choice(pool) for _ in range(rng.randrange(60))]
        if i % 2:
            item = (rng.choice(items)[1] or "").replace(" ", rng.choice([" ", ", ", "\n"]))
            parts.insert(rng.randrange(len(parts) + 1), item.upper() if item.isascii() else item)
        docs.append((i, "; ".join(parts) if i % 3 else " ".join(parts)))
    return docs + [(60, None), (61, ""), (62, "zz"), (63, "The " * 300), (63, "The " * 300)], items


def test_matches_every_window(spark):
    docs, items = sample(1)
    got = benchmark_leaks.find_benchmark_matches(
        spark.createDataFrame(docs, "matches int, text string"), spark.createDataFrame(items, "item_id int, text string")
    )
    got = got.select("doc.*", "n_words", benchmark_leaks.hit_words().alias("n_hit"), "items").collect()
    assert len(got) == len(docs)
    for row in got:
        assert (row.n_words, row.n_hit, sorted(row.items)) == expected(row.text, items), row.text


def test_longest_match_and_place(spark):
    item = " ".join(f"w{i}" for i in range(30))
    doc = "start " + " ".join(f"W{i}" for i in range(5, 25)) + " end"
    got = benchmark_leaks.find_benchmark_matches(
        spark.createDataFrame([(doc,)], "text string"), spark.createDataFrame([(7, item)], "item_id int, text string")
    ).first()
    assert [tuple(m) for m in got.matches] == [("7", 5, 1, 20)]


def test_repetitive_texts_and_a_shared_instruction_take_little_memory(spark):
    """Every word of the first text starts a window that the first item holds 30,000 times."""
    same, shared = "again " * 32_000, " ".join(f"step{i}" for i in range(15))
    items = [("same", same)] + [(f"i{n}", f"{shared} question {n}") for n in range(10_000)]
    tests = benchmark_leaks.ItemSuffixes(*zip(*items), benchmark_leaks.WINDOW_WORDS)
    texts = pa.array([same] + [f"before {shared} after {n}" for n in range(500)])
    tracemalloc.start()
    n_items, spans = [], []
    for _, _, matches, ids in benchmark_leaks.matches_in(texts, tests):
        n_items += ids.value_lengths().to_pylist()
        spans += [m[0]["n_words"] for m in matches.to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_items == [1] + [10_000] * 500 and spans[1:] == [15] * 500 and peak < 300 << 20


def test_blocks_of_items_give_the_same_matches(spark, monkeypatch):
    docs, items = sample(2)
    frames = spark.createDataFrame(docs, "id int, text string"), spark.createDataFrame(items, "item_id int, text string")
    summary = lambda df: sorted((r.id, r.n_hit) for r in df.select("doc.id", benchmark_leaks.hit_words().alias("n_hit")).collect())
    whole = summary(benchmark_leaks.find_benchmark_matches(*frames))
    monkeypatch.setattr(benchmark_leaks, "ITEM_BLOCK_BYTES", 300)
    assert summary(benchmark_leaks.find_benchmark_matches(*frames)) == whole


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "text string"), spark.createDataFrame([], "item_id int, text string")
    assert benchmark_leaks.find_benchmark_matches(docs, items).count() == 0
    one = spark.createDataFrame([("some text",)], "text string")
    assert benchmark_leaks.drop_contaminated(one, items).collect() == one.collect()


def test_job_over_odd_rows(spark, odd_dir):
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{odd_dir}/benchmark.parquet").collect()]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").limit(150).collect()}
    checked = 0
    for row in corpus_jobs.benchmark_contamination(spark, odd_dir).collect():
        if row.doc_id in texts and len(texts[row.doc_id] or "") < 4000:
            n_words, n_hit, ids = expected(texts[row.doc_id], items)
            assert (row.n_words, row.n_hit, row.n_items) == (n_words, n_hit, len(ids))
            assert row.items_sha256 == hashlib.sha256(",".join(ids).encode()).hexdigest()
            checked += 1
    assert checked > 100


def test_searching_many_texts_takes_little_memory():
    tests = benchmark_leaks.ItemSuffixes(["1"], ["one two three four five six seven eight nine ten eleven"], 10)
    text = pa.array(["some plain words of a text that holds nothing " * 20] * 18_000)
    tracemalloc.start()
    assert sum(n for n, *_ in benchmark_leaks.matches_in(text, tests)) == len(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20
