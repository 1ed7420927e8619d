"""Repeated passages, against a direct comparison of every window of words."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

from revscope.llm import repeated_passages


def expected(docs, window=13):
    first = {}
    split = {i: (t or "").encode().split() for i, t in docs}
    for i in sorted(split):
        for j in range(len(split[i]) - window + 1):
            first.setdefault(tuple(split[i][j : j + window]), i)
    out = {}
    for i, words in split.items():
        gone = set()
        for j in range(len(words) - window + 1):
            if first[tuple(words[j : j + window])] < i:
                gone.update(range(j, j + window))
        out[i] = (len(words), len(gone), b" ".join(w for j, w in enumerate(words) if j not in gone).decode())
    return out


def sample(seed, vocabulary):
    rng = random.Random(seed)
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passages = [prose(n) for n in (12, 13, 14, 20, 21, 22, 40, 90)]
    texts = []
    for _ in range(80):
        words = prose(rng.randrange(40))
        for _ in range(rng.randrange(4)):
            cut = rng.choice(passages)
            a = rng.randrange(3)
            words += cut[a : len(cut) - rng.randrange(3)] + prose(rng.randrange(5))
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    texts += texts[:10] + [None, "", " ", "one", " ".join(["again"] * 60), " ".join(["again"] * 70)]
    ids = list(range(-5, len(texts) - 5))
    rng.shuffle(ids)
    return list(zip(ids, texts))


@pytest.mark.parametrize("seed, vocabulary", [(1, ["a", "b"]), (2, [f"w{i}é" for i in range(400)]), (3, list("abcdefgh"))])
def test_removes_what_every_window_shows(spark, monkeypatch, seed, vocabulary):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 3000)
    docs = sample(seed, vocabulary)
    got = repeated_passages.remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == expected(docs)


def test_a_common_phrase_sends_two_rows_of_each_block():
    rng = random.Random(7)
    other = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(12))
    texts = [f"{other()} in the middle of the night {other()}" for _ in range(3000)]
    seeds = repeated_passages._seeds(13)(pa.table({"doc_id": list(range(3000)), "text": texts}))
    assert max(Counter(seeds["anchor"].to_pylist()).values()) == 2


def test_empty_table_and_odd_columns(spark):
    none = spark.createDataFrame([], "id long, body string")
    assert repeated_passages.remove_repeated_passages(none, "id", "body").count() == 0
    rows = [(1, "x " * 20, "a"), (None, "x " * 20, "b"), (2, "x " * 20, "c"), (2, "y", "d")]
    got = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "id int, block string, window string"), "id", "block")
    assert sorted((r.doc_id, r.n_words, r.n_removed) for r in got.collect()) == [(1, 20, 0), (2, 1, 0), (2, 20, 20)]
