"""Spelling variants: near words found by open letters, and odd texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from revscope.llm import spelling_variants


def near_pairs(words):
    """Words that share a pattern with one open letter, or that are another word without one letter."""
    near, patterns = defaultdict(set), defaultdict(set)
    for w in words:
        for i in range(len(w)):
            patterns[w[:i] + "?" + w[i + 1 :]].add(w)
            shorter = w[:i] + w[i + 1 :]
            if shorter in words:
                near[w].add(shorter)
                near[shorter].add(w)
    for group in patterns.values():
        for w in group:
            near[w] |= group - {w}
    return near


def expected(texts, min_letters=6, min_count=5):
    counts = Counter()
    for text in texts:
        plain = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        counts.update(w for w in re.findall("[a-zÀ-ÿ]+", plain) if len(w) >= min_letters)
    counts = {w: n for w, n in counts.items() if n >= min_count}
    pairs = near_pairs(counts)
    near = {w: sorted((-counts[v], v) for v in pairs[w]) for w in counts}
    form = {w: v[0][1] for w, v in near.items() if v and -v[0][0] >= 5 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items())


def grouped(df):
    return sorted(tuple(r) for r in spelling_variants.group_spelling_variants(spelling_variants.find_words(df)).collect())


@pytest.mark.parametrize("block_words", [16_384, 3])
def test_matches_all_pairs(spark, monkeypatch, block_words):
    monkeypatch.setattr(spelling_variants, "BLOCK_WORDS", block_words)
    random.seed(4)
    letters = "abcé÷"
    base = ["".join(random.choices(letters, k=random.choice([5, 6, 7, 7, 8]))) for _ in range(60)]
    chain = ["colour"] * 900 + ["colou"] * 200 + ["colours"] * 150 + ["coloursé"] * 28 + ["colxursé"] * 5
    words = chain + [w for w in base for _ in range(random.choice([1, 5, 9, 60]))]
    random.shuffle(words)
    texts = [random.choice([" ", ", ", "1", "Ā"]).join(words[i : i + 40]) for i in range(0, len(words), 40)]
    got = grouped(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert got == expected(texts)
    assert [r[2] for r in got if r[0] == "colxursé"] == ["colour"]


def test_odd_texts(spark):
    long = "ab" * 3_000
    texts = [None, "", " ", "ABCDEF-abcdef_Abcdef", "ABCDEF", "abcdef", "ÉCOLES " * 6, f"{long} {long}x " * 5, "short words only here"]
    df = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    assert grouped(df) == expected(texts)
    assert grouped(df.limit(0)) == []
