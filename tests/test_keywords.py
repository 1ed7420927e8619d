"""Tokens, terms and keyword votes: small exact cases, laws, resuming, and agreement with reference SQL."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from revscope.functions.labels import corpus_label
from revscope.functions.text import tokenize
from revscope.operators import keywords as kw
from revscope.operators import phrases
from revscope.plans import keyword_queries, keyword_sql
from revscope.sources.review_files import parse_raw_lines
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize(
    "text,tokens",
    [
        ("Don't buy; it's well-made.", ["do", "buy", "it"]),
        ("mp3 player<br />works", ["player", "br", "works"]),
        ("Straße café", ["strasse", "café"]),
        ("good...bad--ugly", ["good", "bad", "ugly"]),
        ("great.really and/or", []),
        ("cannot", ["cannot"]),
        ("ΟΔΟΣ Οδός", ["οδοσ", "οδόσ"]),
        ("", []),
        (None, []),
    ],
)
def test_tokenizer(spark, text, tokens):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(tokenize(F.col("t")).alias("x")).first().x == tokens


def _fields(review_id, stars, body):
    return "\t".join(["US", "1", review_id, "B0", "9", "T", "C", str(stars), "0", "0", "N", "Y", "h", body, "2014-01-01"])


# The small keyword case: id, stars, body (made-up review texts for the test).
REVIEWS = [
    ("R1", 5, "Great story, great books!"),
    ("R2", 5, "The story was well-made. Great price"),
    ("R3", 5, "Price, book and battery: don't buy mp3 batteries"),
    ("R4", 5, "It is ok"),
    ("R5", 5, "GREAT"),
    ("R6", 1, "Terrible battery"),
]


@pytest.fixture(scope="module")
def small_run(spark):
    lines = [("f.tsv", i + 2, _fields(*r)) for i, r in enumerate(REVIEWS)]
    docs = parse_raw_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    docs = docs.where(F.col("star_rating") == 5)
    lexicon = spark.createDataFrame([("books", "book"), ("batteries", "battery")], "form string, lemma string")
    stops = spark.createDataFrame([("the",), ("and",), ("was",)], "word string")
    settings = kw.KeywordSettings(min_count=2, min_docs=2, terms_per_doc=2, top_keywords=500)
    return kw.plan_keywords(docs, ["file_name", "line_no"], lexicon, stops, settings, carry=["review_id"])


def test_small_case_vocabulary_and_encoding(small_run):
    vocab = {r.term: r.term_id for r in small_run.vocabulary.collect()}
    assert vocab == {"book": 0, "great": 1, "price": 2, "story": 3}
    encoded = {r.review_id: r.encoded_text for r in small_run.encoded.collect()}
    assert encoded == {"R1": "1 3 1 0", "R2": "3 1 2", "R3": "2 0", "R4": "", "R5": "1"}


def test_small_case_idf_votes_and_weights(small_run):
    idf = {r.term_id: round(r.idf, 6) for r in small_run.idf().collect()}
    assert idf == {0: 0.916291, 1: 0.510826, 2: 0.916291, 3: 0.916291}
    votes = {r.term: r.votes for r in small_run.votes().collect()}
    assert votes == {"book": 1, "great": 2, "price": 2, "story": 2}
    weights = {r.term: r.weight for r in small_run.weights().collect()}
    assert weights == {"book": 0.5, "great": 1.0, "price": 1.0, "story": 1.0}


def test_first_occurrence_breaks_score_ties(small_run):
    top = small_run.top_terms().join(small_run.encoded.select("file_name", "line_no", "review_id"), ["file_name", "line_no"])
    r1 = sorted((r.position, r.term_id) for r in top.where("review_id = 'R1'").collect())
    assert r1 == [(1, 1), (2, 3)]  # great, then story (occurs before book)


def test_keyword_laws(spark, sf001_dir):
    run = keyword_queries.line_keywords(spark, sf001_dir, kw.KeywordSettings(min_count=20, min_docs=5))
    vocab = run.vocabulary.toPandas()
    assert sorted(vocab.term_id) == list(range(len(vocab)))
    assert list(vocab.sort_values("term_id").term) == sorted(vocab.term, key=lambda t: t.encode("utf-8"))
    idf = run.idf().toPandas().set_index("term_id")
    votes = run.votes().toPandas().set_index("term_id")
    n_docs = run.terms.count()
    assert (idf.n_docs == n_docs).all()
    assert (votes.votes <= idf.loc[votes.index, "df"]).all() and (idf.df <= n_docs).all()
    distinct = run.encoded.select(F.size(F.array_distinct("term_ids")).alias("d")).toPandas().d
    assert votes.votes.sum() == distinct.clip(upper=10).sum()
    decoded = run.encoded.select(kw.parse_ids(F.col("encoded_text")).alias("a"), "term_ids").collect()
    assert all(list(r.a) == list(r.term_ids) for r in decoded)


def test_resuming_from_saved_stages_gives_the_same_votes(spark, sf001_dir, scratch):
    settings = kw.KeywordSettings(min_count=20, min_docs=5)
    resumed = keyword_queries.keywords_from_saved_stages(spark, sf001_dir, output=scratch, settings=settings)
    direct = keyword_queries.line_keywords(spark, sf001_dir, settings).votes()
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, direct.collect()))


def test_stage_outputs_refuse_to_overwrite(spark, sf001_dir, scratch):
    keyword_queries.review_keywords(spark, sf001_dir, output=scratch)
    with pytest.raises(Exception):
        keyword_queries.review_keywords(spark, sf001_dir, output=scratch)
    keyword_queries.review_keywords(spark, sf001_dir, output=scratch, overwrite=True)


NAMES = [
    "review_tokens", "review_terms", "review_term_counts", "term_corpus_stats", "build_vocabulary", "encode_corpus",
    "inverse_document_frequency", "document_tf_idf", "top_terms_per_review", "keyword_votes", "top_keywords",
    "word_cloud_weights", "review_keywords", "keywords_by_category_rating", "documents_without_terms",
    "corpus_size_by_rating", "vocabulary_threshold_search", "review_keywords_typed", "keywords_by_star_rating",
    "winner_review_keywords",
]


@pytest.mark.parametrize("name", NAMES)
def test_keyword_jobs_match_reference_sql(spark, odd_dir, name):
    sql = getattr(keyword_sql, name.upper() + "_SQL")
    assert_matches_sql(getattr(keyword_queries, name)(spark, odd_dir), odd_dir, sql)


def test_one_corpus_and_files_on_storage(spark, scratch):
    # Made-up reviews of two categories with different words.
    bodies = {"amazon_reviews_us_Books_v1_00.tsv": "novel chapter novel", "amazon_reviews_us_Pet_v1_00.tsv": "leash collar"}
    settings = kw.KeywordSettings(min_count=2, min_docs=2, terms_per_doc=2)
    lines = []
    for name, body in bodies.items():
        rows = ["marketplace\tcustomer_id\treview_id"] + [_fields(f"R{i}", 5, body if i < 3 else "nothing") for i in range(4)]
        lines += [(name, i + 1, row) for i, row in enumerate(rows)]
        os.makedirs(f"{scratch}/files", exist_ok=True)
        with open(f"{scratch}/files/{name}", "w") as file:
            file.write("\n".join(rows) + "\n")
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(f"{scratch}/review_lines.parquet")
    lexicon, stops = spark.createDataFrame([("chapters", "chapter")], "form string, lemma string"), spark.createDataFrame([("the",)], "word string")
    lexicon.write.parquet(f"{scratch}/lemma_lexicon.parquet")
    stops.write.parquet(f"{scratch}/stop_words.parquet")
    terms = lambda df: {r.term for r in df.collect()}
    for label, want in (("Books", {"novel", "chapter"}), ("Pet", {"leash", "collar"})):
        assert terms(keyword_queries.review_keywords(spark, scratch, f"{scratch}/a", label=label, rating=5, settings=settings)) == want
        got = keyword_queries.keywords_for_chosen_files(spark, f"{scratch}/files", lexicon, stops, label, 5, f"{scratch}/b", settings=settings)
        assert terms(got) == want
    by_file = keyword_queries.keywords_by_file(spark, scratch, settings=settings).collect()
    assert {(r.corpus_label, r.term, r.votes) for r in by_file} == {("Books", "novel", 3), ("Books", "chapter", 3), ("Pet", "leash", 3), ("Pet", "collar", 3)}


def test_corpora_without_vocabulary_give_no_rows(spark, data_root):
    got = keyword_queries.keywords_by_category_rating(spark, f"{data_root}/sf0.001")
    assert got.count() == 0
    assert got.dtypes == [("corpus_label", "string"), ("rating_filter", "int"), ("term", "string"), ("votes", "bigint"), ("weight", "double")]


def test_limits_cut_with_ties_at_the_edge(spark):
    # Made-up documents of fifteen equally rare words each: ten votes go to those that occur first.
    words = [f"w{chr(97 + i)}x" for i in range(15)]
    terms = spark.createDataFrame([(1, words[::-1]), (2, words[::-1]), (3, ["other"])], "id int, terms array<string>")
    run = kw.plan_from_terms(terms, ["id"], settings=kw.KeywordSettings(min_count=2, min_docs=2, top_keywords=4))
    assert {r.term for r in run.votes().collect()} == set(words[5:])
    # All have two votes, so the first four in code-point order stay.
    assert [r.term for r in run.top_keywords().orderBy("position").collect()] == words[5:9]


def test_helpful_votes_weigh_keywords(spark, scratch):
    rows = [("useful word", 3), ("useful word", None), ("useful word", -2), (None, 7)]
    spark.createDataFrame(rows, "review_body string, helpful_votes int").withColumn("star_rating", F.lit(5)).write.parquet(f"{scratch}/reviews.parquet")
    spark.createDataFrame([("x", "y")], "form string, lemma string").write.parquet(f"{scratch}/lemma_lexicon.parquet")
    spark.createDataFrame([("the",)], "word string").write.parquet(f"{scratch}/stop_words.parquet")
    got = keyword_queries.helpful_review_keywords(spark, scratch, kw.KeywordSettings(min_count=2, min_docs=2))
    assert sorted(map(tuple, got.collect())) == [("useful", 3, 3), ("word", 3, 3)]


def information(table):
    """Mutual information of terms and groups, from (term, group, n) rows."""
    p = table.pivot_table(index="term", columns="g", values="n", aggfunc="sum", fill_value=0).to_numpy().astype(float)
    p /= p.sum()
    outer = p.sum(axis=1, keepdims=True) @ p.sum(axis=0, keepdims=True)
    return (p[p > 0] * np.log(p[p > 0] / outer[p > 0])).sum()


def test_topics_tell_as_much_as_the_categories(spark, sf001_dir):
    assigned = keyword_queries.review_topics(spark, sf001_dir)
    terms = keyword_queries.line_terms(spark, sf001_dir)
    assert assigned.count() == terms.count() and assigned.where("topic not between 0 and 19").count() == 0
    rows = terms.join(assigned, ["file_name", "line_no"]).withColumn("label", corpus_label("file_name"))
    assert rows.where((F.col("topic").isNull()) != (F.size("terms") == 0)).count() == 0
    frequent = rows.select(F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").count().where(F.col("count") >= 0.01 * rows.count())
    uses = rows.select("topic", "label", F.explode("terms").alias("term")).join(frequent, "term").groupBy("term", "topic", "label").agg(F.count("*").alias("n")).toPandas()
    by_topic, by_label = (information(uses.rename(columns={c: "g"})) for c in ("topic", "label"))
    assert by_topic >= 0.6 * by_label, (by_topic, by_label)


def test_phrases_match_reference_sql(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    got = keyword_queries.keyword_phrases(spark, folder)
    assert got.count() > 50
    assert_matches_sql(got, folder, keyword_sql.KEYWORD_PHRASES_SQL)


def test_a_phrase_is_as_strong_as_its_weakest_split(spark):
    """In made-up documents "battery life" always meets, while any term may follow it."""
    docs = [(i, ["battery", "life", w, "unknown"]) for i, w in enumerate(["case", "dog", "lens"] * 30)] + [(100 + i, [w]) for i, w in enumerate(["case", "dog"])] + [(200, [])]
    vocabulary = spark.createDataFrame([(w,) for w in ["battery", "life", "case", "dog", "lens"]], "term string")
    got = phrases.keyword_phrases(spark.createDataFrame(docs, "id int, terms array<string>"), vocabulary, ["id"], min_docs=20, min_score=0).collect()
    score = {r.phrase: r.score for r in got}
    # Each of 270 runs of two terms is one of three kinds, so the ratio is that of a perfect match.
    assert abs(score["battery life"] - 2 * 270 * (math.log(3) - 2 / 3 * math.log(2))) < 1e-6
    assert score["battery life case"] == 0 or score["battery life case"] < score["battery life"]
    assert {r.phrase: r.n_docs for r in got}["battery life"] == 90 and max(r.weight for r in got) == 1


def test_term_statistics_shuffle_only_counts(spark):
    docs = [("x", ["a", "b", "a"]), ("x", ["a"]), ("y", ["a", "a"]), ("y", [])]
    stats = kw.corpus_term_stats(spark.createDataFrame(docs, "label string, terms array<string>"), ["label"])
    assert sorted(map(tuple, stats.collect())) == [("x", "a", 3, 2), ("x", "b", 1, 1), ("y", "a", 2, 1)]
    assert stats._jdf.queryExecution().sparkPlan().toString().count("Aggregate") == 2


def test_phrase_counts_are_not_grouped_by_document(spark):
    known = spark.createDataFrame([(["a", "b", "a", "b"],), (["a", None, "b"],), (["a", "b"],), ([],)], "terms array<string>")
    counts = kw.count_items(phrases._run_parts(known), "parts", "text")
    assert {r.text: (r.n, r.n_docs) for r in counts.where("text like '% whole %'").collect()} == {
        "2 whole a b": (3, 2), "2 whole b a": (1, 1), "3 whole a b a": (1, 1), "3 whole b a b": (1, 1),
    }
    assert counts._jdf.queryExecution().sparkPlan().toString().count("Aggregate") == 2


def test_ids_are_counted_within_their_row(spark):
    encoded = spark.createDataFrame([(1, [7, 3, 7, 7]), (2, []), (3, [5])], "id int, term_ids array<bigint>")
    found = kw.id_occurrences(encoded, ["id"])
    assert sorted(map(tuple, found.collect())) == [(1, 4, 3, 1, 1), (1, 4, 7, 3, 0), (3, 1, 5, 1, 0)]
    assert "Aggregate" not in found._jdf.queryExecution().sparkPlan().toString()


def test_large_corpora_are_spread_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(kw, "TASK_TEXT_BYTES", 10)
    docs = spark.range(100).select(F.col("id").alias("doc_id"), F.lit("ten letters").alias("review_body"))
    tokens = kw.document_tokens(docs, ["doc_id"])
    assert tokens.rdd.getNumPartitions() == 110 and tokens.count() == 100
