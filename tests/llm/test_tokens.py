"""Encoding, decoding and token files, against the tokenizers library and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
import string
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from revscope.llm import bpe, corpus_jobs, token_files
from revscope.llm.perfect_hash import PerfectHash

PIECES = list("aaabcdehinorst 'sŚéÉßİIΣς\u0338\u0301=<>|.,!09½Ⅷ\x85\u3000中😀\n\t") + ["<|endoftext|>", "'ll", "'RE", "aaaa", "</w>", "the", "ing"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], corpus_jobs.VOCABULARY))


def odd_texts(n):
    rng = random.Random(4)
    return ["".join(rng.choice(PIECES) for _ in range(rng.randrange(50))) for _ in range(n)]


@pytest.mark.parametrize("encoder", [bpe.BytePairEncoder, token_files.LibraryEncoder])
def test_encodes_as_the_library_does(library, encoder):
    own = encoder(corpus_jobs.read_vocabulary())
    for text in odd_texts(3000):
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("encoder", [bpe.BytePairEncoder, token_files.LibraryEncoder])
def test_capital_letters_with_combining_accents(library, encoder):
    own = encoder(corpus_jobs.read_vocabulary())
    for letter in string.ascii_uppercase:
        for accent in map(chr, range(0x300, 0x370)):
            for text in (letter + accent, f"Ab{letter}{accent}\u0301c, X"):
                assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, ascii(text)


def test_ordinary_words_go_straight_to_the_model(library):
    own = token_files.LibraryEncoder(corpus_jobs.read_vocabulary())
    own.encode(", !!! $%")
    # Without the library's slow whole encoding, which other words need.
    own.tokenizer = None
    text = "Word, naïve!!! déjà, größte$% lætið"
    assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_encoding_job_over_odd_rows(spark, odd_dir, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    got = corpus_jobs.encoded_documents(spark, odd_dir).collect()
    assert len(got) == len(texts)
    for row in got[:300]:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        text = library.decode(ids, skip_special_tokens=False)
        want = len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == want


def test_file_job_over_odd_rows(spark, odd_dir, library, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_TEXT_BYTES", 300_000)
    monkeypatch.setattr(token_files, "INDEX_PART_KEYS", 100)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    got = {r.doc_id: r for r in corpus_jobs.document_token_files(spark, odd_dir).collect()}
    assert sorted(got) == sorted(texts)
    start = 0
    for doc_id in sorted(texts):
        ids = np.array(library.encode(texts[doc_id], add_special_tokens=False).ids + [corpus_jobs.END_ID], "<u4")
        row = got[doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_files_with_repeated_and_unknown_keys(spark, scratch):
    docs = spark.createDataFrame([(5, "a b", 1), (5, "c", 2), (None, "x", 3), (-1, None, 4)], "key int, body string, file int")
    files = token_files.TokenFiles.write(docs, f"{scratch}/tokens", corpus_jobs.read_vocabulary(), 2, "key", "body")
    got = files.read(spark.createDataFrame([(5,), (-1,), (77,)], "doc_id long")).collect()
    assert sorted((r.doc_id, r.start, r.n_tokens) for r in got) == [(-1, 0, 1), (5, 1, 5)]
    empty = token_files.TokenFiles.write(docs.limit(0), f"{scratch}/none", corpus_jobs.read_vocabulary(), 2, "key", "body")
    assert empty.read(spark.createDataFrame([(5,)], "doc_id long")).count() == 0


def test_perfect_hash_gives_every_key_its_own_slot():
    keys = np.random.default_rng(1).permutation(100_000).astype(np.uint64)
    index = PerfectHash.build(keys)
    assert np.array_equal(np.sort(index.slots(keys)), np.arange(len(keys)))
    assert len(PerfectHash.build(keys[:0]).slots(keys[:5])) == 5
    with pytest.raises(ValueError):
        PerfectHash.build(np.zeros(2, np.uint64))
