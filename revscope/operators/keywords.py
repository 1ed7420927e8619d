"""Keywords that characterise a set of reviews, by per-review TF-IDF voting.

Each document (a review) is turned into analysis terms: word tokens, mapped
to their noun lemma, without stop words or words under three letters. Terms
frequent enough across the corpus form the vocabulary, numbered densely in
code-point order. Each document scores its vocabulary terms by
``n / in-vocabulary length * ln(N / df)`` and votes for its ten best; the vote
counts, scaled by the largest, size a word cloud.

Every operator takes a ``key`` (the columns identifying a document) and an
optional ``corpus`` (columns naming independent corpora, such as a file label
and a rating). All corpora are computed in one plan: counts, vocabularies,
document frequencies and rankings are simply grouped by the corpus columns as
well. ``corpus`` columns must be part of ``key``.

Plan shape. Whole documents are hash-partitioned by their key before they are
tokenized; that is the one shuffle of the text itself. Regrouping tokens into
one row of terms per document, counting terms within a document and ranking a
document's terms need no further shuffle, so token rows never move between
machines. Only per-term statistics (term counts, document frequencies and
votes) shuffle, and Spark combines them map-side first, so a term that occurs
in nearly every review costs no more than a rare one. The lemma, stop-word and
vocabulary tables are joined without a hint: Spark broadcasts them when their
size in bytes allows and shuffle-joins them otherwise. Document frequencies come
from the vocabulary, so the encoded corpus is unpacked once for the votes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revscope.functions.text import tokenize
from revscope.operators.numbering import number_within
from revscope.session import materialize

# Vocabulary thresholds: a term needs this many occurrences and this many documents (both inclusive).
DEFAULT_MIN_COUNT = 500
DEFAULT_MIN_DOCS = 50
# Terms each document votes for.
DEFAULT_TERMS_PER_DOC = 10
# Keywords kept for the word cloud.
DEFAULT_TOP_KEYWORDS = 500
# Shortest term kept, in characters.
MIN_TERM_LENGTH = 3
# Bytes of text, and terms, that a task takes on average at most: what it sorts then fits in memory.
TASK_TEXT_BYTES = 32 << 20
TASK_TERMS = 4 << 20
# Scores are compared at this many decimals, so rounding noise cannot reorder equal scores.
SCORE_DECIMALS = 9


@dataclass(frozen=True)
class KeywordSettings:
    """Parameters of one keyword run."""

    min_count: int = DEFAULT_MIN_COUNT
    min_docs: int = DEFAULT_MIN_DOCS
    terms_per_doc: int = DEFAULT_TERMS_PER_DOC
    top_keywords: int = DEFAULT_TOP_KEYWORDS


def deal_out(docs: DataFrame, key: Sequence[str], size: Column, task_size: int) -> DataFrame:
    """Spread whole documents by their key, over more partitions than usual if their total ``size`` needs them."""
    n = (docs.select(F.sum(size)).first()[0] or 0) // task_size
    usual = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return docs.repartition(n, *key) if n > usual else docs.repartition(*key)


def document_tokens(docs: DataFrame, key: Sequence[str], body: str = "review_body", carry: Sequence[str] = ()) -> DataFrame:
    """One row per document with its word tokens in order.

    Documents are dealt out by their key first. That spreads the work evenly however the input is
    split, and later steps that group by document need no further shuffle.
    """
    dealt = deal_out(docs.select(*key, *carry, body), key, F.octet_length(body), TASK_TEXT_BYTES)
    return dealt.select(*key, *carry, tokenize(F.col(body)).alias("tokens"))


def document_terms(
    docs: DataFrame,
    key: Sequence[str],
    lexicon: DataFrame,
    stop_words: DataFrame,
    body: str = "review_body",
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per document with its analysis terms in order, repeats kept, possibly empty.

    A token equal to a lexicon ``form`` becomes that form's ``lemma``; other
    tokens stay as they are. Stop words are removed after lemmatizing, then
    terms shorter than three characters. Documents without any term keep a
    row with an empty array.
    """
    lemmas = lexicon.groupBy(F.col("form").alias("token")).agg(F.min("lemma").alias("lemma"))
    stops = stop_words.select(F.col("word").alias("term")).distinct().withColumn("_stop", F.lit(True))
    tokens = document_tokens(docs, key, body, carry)
    rows = tokens.select(*key, *carry, F.posexplode_outer("tokens").alias("pos", "token"))
    rows = rows.join(lemmas, "token", "left").withColumn("term", F.coalesce(F.col("lemma"), F.col("token")))
    rows = rows.join(stops, "term", "left")
    keep = F.col("term").isNotNull() & F.col("_stop").isNull() & (F.length("term") >= MIN_TERM_LENGTH)
    # Dropped tokens are discarded before the grouping, except one row per document so that none vanishes.
    rows = rows.where(keep | F.col("pos").isNull() | (F.col("pos") == 0))
    grouped = rows.groupBy(*key).agg(
        *[F.first(c).alias(c) for c in carry],
        F.array_sort(F.collect_list(F.when(keep, F.struct("pos", "term")))).alias("_kept"),
    )
    return grouped.select(*key, *carry, F.transform("_kept", lambda s: s["term"]).alias("terms"))


def term_occurrences(terms: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per document and distinct term: occurrences ``n`` and 0-based ``first_pos`` in the terms array."""
    exploded = terms.select(*key, F.posexplode("terms").alias("pos", "term"))
    return exploded.groupBy(*key, "term").agg(
        F.count("*").alias("n"), F.min("pos").cast("int").alias("first_pos")
    )


def count_items(docs: DataFrame, items: str, name: str, corpus: Sequence[str] = ()) -> DataFrame:
    """Per corpus and element ``name`` of the array ``items``: occurrences ``n``, and ``n_docs``, the rows that contain it.

    Each row lists its elements and then each distinct one again, so nothing has to be grouped by document
    and only the counts of each task shuffle.
    """
    listed = F.posexplode(F.concat(items, F.array_distinct(items))).alias("_pos", name)
    rows = docs.select(*corpus, F.size(items).alias("_size"), listed)
    first = F.col("_pos") < F.col("_size")
    return rows.groupBy(*corpus, name).agg(F.count(F.when(first, 1)).alias("n"), F.count(F.when(~first, 1)).alias("n_docs"))


def corpus_term_stats(terms: DataFrame, corpus: Sequence[str] = ()) -> DataFrame:
    """Per corpus and term: total occurrences and number of documents containing it; ``terms`` has a row per document."""
    return count_items(terms, "terms", "term", corpus).withColumnsRenamed({"n": "term_count", "n_docs": "doc_count"})


def build_vocabulary(
    stats: DataFrame,
    min_count: int = DEFAULT_MIN_COUNT,
    min_docs: int = DEFAULT_MIN_DOCS,
    corpus: Sequence[str] = (),
) -> DataFrame:
    """Terms meeting both thresholds, numbered 0..V-1 per corpus in code-point order of the term."""
    kept = stats.where((F.col("term_count") >= min_count) & (F.col("doc_count") >= min_docs))
    numbered = number_within(kept, group=list(corpus), order=[F.col("term").asc()], name="term_id", start=0)
    return numbered.select(*corpus, "term", F.col("term_id").cast("long").alias("term_id"), "term_count", "doc_count")


def encode_documents(
    terms: DataFrame,
    vocabulary: DataFrame,
    key: Sequence[str],
    carry: Sequence[str] = (),
    corpus: Sequence[str] = (),
) -> DataFrame:
    """Each document's terms replaced by vocabulary ids, in order with repeats; others dropped.

    Every document keeps a row, with ``term_ids = []`` and ``encoded_text = ''``
    when none of its terms is in the vocabulary. ``encoded_text`` is the ids as
    decimal numbers joined by single spaces.
    """
    ids = vocabulary.select(*corpus, "term", "term_id")
    dealt = deal_out(terms.select(*key, *carry, "terms"), key, F.size("terms"), TASK_TERMS)
    exploded = dealt.select(*key, *carry, F.posexplode_outer("terms").alias("pos", "term"))
    matched = exploded.join(ids, [*corpus, "term"], "left")
    # Other terms are discarded before the grouping, except one row per document so that none vanishes.
    matched = matched.where(F.col("term_id").isNotNull() | F.col("pos").isNull() | (F.col("pos") == 0))
    grouped = matched.groupBy(*key).agg(
        *[F.first(c).alias(c) for c in carry],
        F.array_sort(F.collect_list(F.when(F.col("term_id").isNotNull(), F.struct("pos", "term_id")))).alias("_ids"),
    )
    encoded = grouped.select(*key, *carry, F.transform("_ids", lambda s: s["term_id"]).alias("term_ids"))
    return encoded.withColumn("encoded_text", join_ids(F.col("term_ids")))


def join_ids(ids: Column) -> Column:
    """Ids as decimal numbers separated by single spaces (``''`` for none)."""
    return F.array_join(F.transform(ids, lambda i: i.cast("string")), " ")


def parse_ids(text: Column) -> Column:
    """The inverse of :func:`join_ids`; null or empty text gives ``[]``."""
    return F.when((text.isNull()) | (text == ""), F.array().cast("array<bigint>")).otherwise(
        F.split(text, " ").cast("array<bigint>")
    )


def document_counts(docs: DataFrame, corpus: Sequence[str] = ()) -> DataFrame | Column:
    """``N`` per corpus: a table ``(corpus..., n_docs)``, or a scalar subquery when there is one corpus."""
    if not corpus:
        return docs.select(F.count("*")).scalar()
    return docs.groupBy(*corpus).agg(F.count("*").alias("n_docs"))


def with_document_count(df: DataFrame, n_docs: DataFrame | Column, corpus: Sequence[str] = ()) -> DataFrame:
    """Attach ``n_docs`` of each row's corpus."""
    if isinstance(n_docs, Column):
        return df.withColumn("n_docs", n_docs)
    return df.join(n_docs, list(corpus))


def id_occurrences(encoded: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per document with ids and distinct id: ``n``, ``first_pos`` and the document's ``doc_length``."""
    length = F.size("term_ids").cast("long").alias("doc_length")
    placed = F.array_sort(F.transform("term_ids", lambda i, pos: F.struct(i.alias("term_id"), pos.alias("pos"))))
    docs = encoded.where(F.size("term_ids") > 0).select(*key, length, placed.alias("_ids"))
    # Equal ids stand together, by place. Counting them within the row keeps memory small however many documents a task has.
    new = lambda i: (i == 0) | (F.get("_ids", i)["term_id"] != F.get("_ids", i - 1)["term_id"])
    docs = docs.withColumn("_starts", F.filter(F.sequence(F.lit(0), F.size("_ids") - 1), new))

    def counted(start: Column, i: Column) -> Column:
        found, end = F.get("_ids", start), F.coalesce(F.get("_starts", i + 1), F.size("_ids"))
        return F.struct(found["term_id"].alias("term_id"), (end - start).cast("long").alias("n"), found["pos"].alias("first_pos"))

    return docs.select(*key, "doc_length", F.inline(F.transform("_starts", counted)))


def inverse_document_frequency(vocabulary: DataFrame, n_docs: DataFrame | Column, corpus: Sequence[str] = ()) -> DataFrame:
    """Per vocabulary term: ``df`` (documents containing it, as counted for the vocabulary) and unsmoothed ``idf = ln(N / df)``."""
    df = with_document_count(vocabulary.select(*corpus, "term_id", "term", F.col("doc_count").alias("df")), n_docs, corpus)
    return df.withColumn("idf", F.ln(F.col("n_docs") / F.col("df")))


def tf_idf(occurrences: DataFrame, idf: DataFrame, corpus: Sequence[str] = ()) -> DataFrame:
    """Score of each id in each document: ``n / doc_length * idf``, no normalisation across the document."""
    joined = occurrences.join(idf.select(*corpus, "term_id", "idf"), [*corpus, "term_id"])
    tf = F.col("n") / F.col("doc_length")
    return joined.withColumn("tf", tf).withColumn("score", F.col("tf") * F.col("idf"))


def top_terms(scores: DataFrame, key: Sequence[str], k: int = DEFAULT_TERMS_PER_DOC) -> DataFrame:
    """Each document's ``k`` best ids by score, ties to the id that occurs first, with ``position`` 1..k."""
    order = Window.partitionBy(*key).orderBy(
        F.round("score", SCORE_DECIMALS).desc(), F.col("first_pos").asc(), F.col("term_id").asc()
    )
    return scores.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)


def keyword_votes(top: DataFrame, vocabulary: DataFrame, corpus: Sequence[str] = ()) -> DataFrame:
    """Per corpus and id with at least one vote: the number of documents voting for it, and its term."""
    votes = top.groupBy(*corpus, "term_id").agg(F.count("*").alias("votes"))
    return votes.join(vocabulary.select(*corpus, "term_id", "term"), [*corpus, "term_id"]).select(
        *corpus, "term_id", "term", "votes"
    )


def top_keywords(votes: DataFrame, k: int = DEFAULT_TOP_KEYWORDS, corpus: Sequence[str] = ()) -> DataFrame:
    """The ``k`` most voted terms per corpus, ties by term in code-point order, with 1-based ``position``."""
    order = Window.partitionBy(*corpus).orderBy(F.col("votes").desc(), F.col("term").asc())
    ranked = votes.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return ranked.select(*corpus, "term", "votes", "position")


def cloud_weights(top: DataFrame, corpus: Sequence[str] = ()) -> DataFrame:
    """Word-cloud weight of each kept keyword: its votes over the corpus's largest vote count."""
    leader = F.max("votes").over(Window.partitionBy(*corpus))
    return top.select(*corpus, "term", "votes", (F.col("votes") / leader).alias("weight"))


@dataclass
class KeywordRun:
    """The stages of one keyword run, as lazy DataFrames."""

    terms: DataFrame
    stats: DataFrame
    vocabulary: DataFrame
    encoded: DataFrame
    n_docs: DataFrame | Column
    key: list[str]
    corpus: list[str]
    settings: KeywordSettings

    def occurrences(self) -> DataFrame:
        return id_occurrences(self.encoded, self.key)

    def idf(self) -> DataFrame:
        return inverse_document_frequency(self.vocabulary, self.n_docs, self.corpus)

    def scores(self) -> DataFrame:
        return tf_idf(self.occurrences(), self.idf(), self.corpus)

    def top_terms(self) -> DataFrame:
        return top_terms(self.scores(), self.key, self.settings.terms_per_doc)

    def votes(self) -> DataFrame:
        return keyword_votes(self.top_terms(), self.vocabulary, self.corpus)

    def top_keywords(self) -> DataFrame:
        return top_keywords(self.votes(), self.settings.top_keywords, self.corpus)

    def weights(self) -> DataFrame:
        return cloud_weights(self.top_keywords(), self.corpus)


def votes_from_encoded(
    encoded: DataFrame,
    vocabulary: DataFrame,
    n_docs: DataFrame | Column,
    key: Sequence[str],
    corpus: Sequence[str] = (),
    terms_per_doc: int = DEFAULT_TERMS_PER_DOC,
) -> tuple[DataFrame, DataFrame]:
    """IDF and votes from an encoded corpus and its vocabulary, as when resuming from saved stages."""
    idf = inverse_document_frequency(vocabulary, n_docs, corpus)
    top = top_terms(tf_idf(id_occurrences(encoded, key), idf, corpus), key, terms_per_doc)
    return idf, keyword_votes(top, vocabulary, corpus)


def plan_from_terms(
    terms: DataFrame,
    key: Sequence[str],
    corpus: Sequence[str] = (),
    settings: KeywordSettings = KeywordSettings(),
    carry: Sequence[str] = (),
) -> KeywordRun:
    """Count terms, build the vocabulary and encode documents from per-document terms."""
    key = list(key)
    corpus = list(corpus)
    stats = corpus_term_stats(terms, corpus)
    vocabulary = build_vocabulary(stats, settings.min_count, settings.min_docs, corpus)
    encoded = encode_documents(terms, vocabulary, key, carry, corpus)
    return KeywordRun(terms, stats, vocabulary, encoded, document_counts(terms, corpus), key, corpus, settings)


def plan_keywords(
    docs: DataFrame,
    key: Sequence[str],
    lexicon: DataFrame,
    stop_words: DataFrame,
    settings: KeywordSettings = KeywordSettings(),
    corpus: Sequence[str] = (),
    carry: Sequence[str] = (),
    body: str = "review_body",
) -> KeywordRun:
    """Tokenize, count, build the vocabulary and encode; later stages are derived lazily.

    The per-document terms are saved once to the checkpoint folder, so the
    text is tokenized a single time however many stages read it, and a lost
    executor never forces re-tokenizing the corpus.
    """
    terms = materialize(document_terms(docs, list(key), lexicon, stop_words, body, carry))
    return plan_from_terms(terms, key, corpus, settings, carry)
