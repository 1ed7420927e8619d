"""Keyword jobs over a data folder.

The review-line jobs read raw export lines (``review_lines``) with the
keyword reader: every line that is not a header and has at least three fields
is a document, identified by its file and line number, so repeated lines and
repeated review ids stay separate documents. The typed-review jobs read the
bodies of the ``reviews`` table instead. Both use the ``lemma_lexicon`` and
``stop_words`` tables of the same folder.

Jobs that save stages write them under a fresh folder below the session's
checkpoint folder unless an output folder is given; existing output is only
replaced when ``overwrite`` is requested.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.functions.labels import ALL_LABEL, corpus_label
from revscope.operators import keywords as kw
from revscope.operators import phrases, search, topics
from revscope.operators.ranking import drop_incomplete, top_products
from revscope.session import materialize, run_folder
from revscope.sources.review_files import parse_raw_lines, scan_review_lines
from revscope.sources.schema import PRODUCT_KEY
from revscope.sources.tables import read_table, save_table, write_mode

# A review line is identified by its file and its line number.
LINE_KEY = ["file_name", "line_no"]
# What complaints and wishes a shop looks for in its reviews.
SEARCHES = ("battery died", "dog leash broke", "gift for daughter", "Cracked lens!")
# Rating value meaning "all ratings" in stage folder names.
ALL_RATINGS = -1
# Keyword settings for the small corpus of one product's own reviews.
WINNER_SETTINGS = kw.KeywordSettings(min_count=20, min_docs=5, terms_per_doc=10, top_keywords=20)
# Keywords kept per star rating in the rating contrast.
KEYWORDS_PER_RATING = 50
# Vocabulary size the threshold search aims to stay within.
TARGET_VOCABULARY = 2000


def line_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of the review lines: ``file_name, line_no, review_id, star_rating, review_body``."""
    return parse_raw_lines(read_table(spark, data_dir, "review_lines"))


def language_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The lemma lexicon and the stop-word list."""
    return read_table(spark, data_dir, "lemma_lexicon"), read_table(spark, data_dir, "stop_words")


def line_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    lexicon, stops = language_tables(spark, data_dir)
    return kw.document_terms(line_documents(spark, data_dir), LINE_KEY, lexicon, stops)


def line_keywords(spark: SparkSession, data_dir: str, settings: kw.KeywordSettings = kw.KeywordSettings()) -> kw.KeywordRun:
    """The keyword run over every review line, all ratings."""
    lexicon, stops = language_tables(spark, data_dir)
    return kw.plan_keywords(line_documents(spark, data_dir), LINE_KEY, lexicon, stops, settings, carry=["review_id"])


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens of each review line's body, in order."""
    return kw.document_tokens(line_documents(spark, data_dir), LINE_KEY)


def review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis terms of each review line: noun lemmas without stop words or short words."""
    return line_terms(spark, data_dir)


def review_search(
    spark: SparkSession, data_dir: str, searches: Sequence[str] = SEARCHES, index: str | None = None, overwrite: bool = False
) -> DataFrame:
    """The ten best matching review lines for each of ``searches``.

    The word index is saved to ``index``; later searches can use it by
    :func:`revscope.operators.search.search_index` without reading the reviews again.
    """
    lexicon, stops = language_tables(spark, data_dir)
    index = index or f"{run_folder(spark, 'review_search')}/index"
    search.save_index(materialize(line_terms(spark, data_dir)), LINE_KEY, index, overwrite)
    asked = spark.createDataFrame([(s, s) for s in dict.fromkeys(searches)], "search string, review_body string")
    return search.search_index(spark, index, kw.document_terms(asked, ["search"], lexicon, stops), LINE_KEY)


def review_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and first position of each term in each review line."""
    return kw.term_occurrences(line_terms(spark, data_dir), LINE_KEY)


def term_corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total occurrences and number of review lines of every term, before pruning."""
    return kw.corpus_term_stats(line_terms(spark, data_dir))


def build_vocabulary(spark: SparkSession, data_dir: str, output: str | None = None, overwrite: bool = False) -> DataFrame:
    """The pruned vocabulary with dense ids, saved as a stage table a later run can resume from."""
    vocabulary = line_keywords(spark, data_dir).vocabulary
    return save_table(vocabulary, output or f"{run_folder(spark, 'build_vocabulary')}/vocabulary", overwrite)


def encode_corpus(spark: SparkSession, data_dir: str, output: str | None = None, overwrite: bool = False) -> DataFrame:
    """Every review line's terms as vocabulary ids, saved as the encoded-corpus stage."""
    encoded = line_keywords(spark, data_dir).encoded.select(*LINE_KEY, "review_id", "term_ids", "encoded_text")
    return save_table(encoded, output or f"{run_folder(spark, 'encode_corpus')}/encoded", overwrite)


def inverse_document_frequency(spark: SparkSession, data_dir: str, output: str | None = None, overwrite: bool = False) -> DataFrame:
    """``ln(N / df)`` of each vocabulary term over all review lines, saved as a stage table."""
    run = line_keywords(spark, data_dir)
    idf = run.idf().select("term_id", "term", "df", "n_docs", "idf")
    return save_table(idf, output or f"{run_folder(spark, 'inverse_document_frequency')}/idf", overwrite)


def document_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF score of each vocabulary term in each review line."""
    return line_keywords(spark, data_dir).scores().select(*LINE_KEY, "term_id", "n", "doc_length", "tf", "score")


def top_terms_per_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review line's ten best terms by TF-IDF, ties to the earlier first occurrence."""
    return line_keywords(spark, data_dir).top_terms().select(*LINE_KEY, "term_id", "position")


def keyword_votes(spark: SparkSession, data_dir: str, output: str | None = None, overwrite: bool = False) -> DataFrame:
    """Votes per vocabulary term, saved as a stage table ordered by votes descending."""
    votes = line_keywords(spark, data_dir).votes().orderBy(F.col("votes").desc(), F.col("term").asc())
    return save_table(votes, output or f"{run_folder(spark, 'keyword_votes')}/votes", overwrite)


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 500 most voted keywords, ties by term."""
    return line_keywords(spark, data_dir).top_keywords()


def word_cloud_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-cloud weight of each of the 500 top keywords."""
    return line_keywords(spark, data_dir).weights()


def stage_folder(root: str, label: str | None, rating: int | None) -> str:
    return f"{root.rstrip('/')}/{label or ALL_LABEL}/{ALL_RATINGS if rating is None else rating}"


def chosen_documents(docs: DataFrame, label: str | None, rating: int | None) -> DataFrame:
    """The documents of one corpus: those of files with this label, with this rating; None takes all."""
    if label is not None:
        docs = docs.where(corpus_label("file_name") == label)
    if rating is not None and rating != ALL_RATINGS:
        docs = docs.where(F.col("star_rating") == rating)
    return docs


def save_first_stages(
    docs: DataFrame,
    lexicon: DataFrame,
    stops: DataFrame,
    stage_dir: str,
    settings: kw.KeywordSettings,
    overwrite: bool,
) -> None:
    """Tokenize once, then save the vocabulary and the encoded corpus of one corpus."""
    run = kw.plan_keywords(docs, LINE_KEY, lexicon, stops, settings, carry=["review_id"])
    vocabulary = save_table(run.vocabulary, f"{stage_dir}/vocabulary", overwrite)
    encoded = kw.encode_documents(run.terms, vocabulary, LINE_KEY, carry=["review_id"])
    save_table(encoded.select(*LINE_KEY, "review_id", "term_ids", "encoded_text"), f"{stage_dir}/encoded", overwrite)


def resume_from_stages(
    spark: SparkSession,
    stage_dir: str,
    settings: kw.KeywordSettings,
    overwrite: bool,
) -> DataFrame:
    """Finish a keyword run from its saved vocabulary and encoded corpus, without reading any text.

    ``N`` is the number of encoded documents (every document has an encoded
    row, empty or not). Saves the idf and vote stages and the weights table,
    and returns the saved votes.
    """
    vocabulary = spark.read.parquet(f"{stage_dir}/vocabulary")
    encoded = spark.read.parquet(f"{stage_dir}/encoded")
    encoded = encoded.select(*LINE_KEY, kw.parse_ids(F.col("encoded_text")).alias("term_ids"))
    n_docs = encoded.select(F.count("*")).scalar()
    idf, votes = kw.votes_from_encoded(encoded, vocabulary, n_docs, LINE_KEY, terms_per_doc=settings.terms_per_doc)
    save_table(idf.select("term_id", "term", "df", "n_docs", "idf"), f"{stage_dir}/idf", overwrite)
    votes = save_table(votes.orderBy(F.col("votes").desc(), F.col("term").asc()), f"{stage_dir}/votes", overwrite)
    weights = kw.cloud_weights(kw.top_keywords(votes, settings.top_keywords))
    save_table(weights, f"{stage_dir}/weights", overwrite)
    return votes


def keyword_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-cloud keywords of two or three words: vocabulary terms that follow each other more often than by chance."""
    run = line_keywords(spark, data_dir)
    return phrases.keyword_phrases(run.terms, run.vocabulary, LINE_KEY)


def review_keywords(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
    label: str | None = None,
    rating: int | None = None,
    settings: kw.KeywordSettings = kw.KeywordSettings(),
) -> DataFrame:
    """The whole keyword job from raw lines to word-cloud weights, saving every stage.

    ``label`` chooses the files of one category, ``rating`` one star rating; without them all count.
    Stages go to ``<output>/<label>/<rating>/`` (rating ``-1`` for all ratings):
    ``vocabulary``, ``encoded``, ``idf``, ``votes`` and ``weights``.
    """
    stage_dir = stage_folder(output or run_folder(spark, "review_keywords"), label, rating)
    docs = chosen_documents(line_documents(spark, data_dir), label, rating)
    save_first_stages(docs, *language_tables(spark, data_dir), stage_dir, settings, overwrite)
    resume_from_stages(spark, stage_dir, settings, overwrite)
    return spark.read.parquet(f"{stage_dir}/weights")


def keywords_for_chosen_files(
    spark: SparkSession,
    path: str,
    lexicon: DataFrame,
    stop_words: DataFrame,
    label: str | None = None,
    rating: int | None = None,
    output: str | None = None,
    overwrite: bool = False,
    settings: kw.KeywordSettings = kw.KeywordSettings(),
) -> DataFrame:
    """The keyword job on export files in a folder: word-cloud weights of one category's files and one star rating.

    Only files whose name carries the label are opened. Stages are saved as by :func:`review_keywords`.
    """
    lines = scan_review_lines(spark, path, f"*_us_{label}_v1_*" if label else None)
    stage_dir = stage_folder(output or run_folder(spark, "keywords_for_chosen_files"), label, rating)
    save_first_stages(chosen_documents(parse_raw_lines(lines), label, rating), lexicon, stop_words, stage_dir, settings, overwrite)
    resume_from_stages(spark, stage_dir, settings, overwrite)
    return spark.read.parquet(f"{stage_dir}/weights")


def keywords_from_saved_stages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
    settings: kw.KeywordSettings = kw.KeywordSettings(),
) -> DataFrame:
    """Stop a keyword run after its first two stages, then finish it from the saved stages only."""
    stage_dir = stage_folder(output or run_folder(spark, "keywords_from_saved_stages"), None, None)
    save_first_stages(line_documents(spark, data_dir), *language_tables(spark, data_dir), stage_dir, settings, overwrite)
    return resume_from_stages(spark, stage_dir, settings, overwrite).select("term_id", "term", "votes")


def labelled_line_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms of every review line with its corpus label and rating, saved once."""
    lexicon, stops = language_tables(spark, data_dir)
    docs = line_documents(spark, data_dir).withColumn("corpus_label", corpus_label("file_name"))
    return materialize(
        kw.document_terms(docs, LINE_KEY, lexicon, stops, carry=["review_id", "star_rating", "corpus_label"])
    )


def keywords_by_category_rating(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
    settings: kw.KeywordSettings = kw.KeywordSettings(),
) -> DataFrame:
    """Word-cloud keywords of every (corpus label, rating) corpus, each with its own N and vocabulary.

    Rating ``-1`` is the corpus of all ratings of a label, nulls included. The
    text is tokenized once; each document's terms are then assigned to its
    rating's corpus and to the all-ratings corpus, and all corpora are counted,
    numbered and ranked in one plan. The result is written partitioned by
    label and rating.
    """
    terms = labelled_line_terms(spark, data_dir)
    rating = F.col("star_rating")
    filters = F.when(rating.between(1, 5), F.array(F.lit(ALL_RATINGS), rating)).otherwise(F.array(F.lit(ALL_RATINGS)))
    expanded = terms.withColumn("rating_filter", F.explode(filters.cast("array<int>")))
    corpus = ["corpus_label", "rating_filter"]
    run = kw.plan_from_terms(expanded, [*corpus, *LINE_KEY], corpus, settings)
    weights = run.weights().select(*corpus, "term", "votes", "weight")
    path = output or f"{run_folder(spark, 'keywords_by_category_rating')}/weights"
    weights.write.mode(write_mode(overwrite)).partitionBy(*corpus).parquet(path)
    # With the schema given, a result without rows reads back as well.
    return spark.read.schema(weights.schema).parquet(path).select(*corpus, "term", "votes", "weight")


def keywords_by_file(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
    settings: kw.KeywordSettings = kw.KeywordSettings(),
) -> DataFrame:
    """Keyword votes of every export file as a corpus of its own, saved partitioned by label and file name."""
    lexicon, stops = language_tables(spark, data_dir)
    run = kw.plan_keywords(line_documents(spark, data_dir), LINE_KEY, lexicon, stops, settings, corpus=["file_name"])
    votes = run.votes().select("file_name", corpus_label("file_name").alias("corpus_label"), "term", "votes")
    path = output or f"{run_folder(spark, 'keywords_by_file')}/votes"
    votes.write.mode(write_mode(overwrite)).partitionBy("corpus_label", "file_name").parquet(path)
    return spark.read.schema(votes.schema).parquet(path).select(votes.columns)


def documents_without_terms(spark: SparkSession, data_dir: str, settings: kw.KeywordSettings = kw.KeywordSettings()) -> DataFrame:
    """Per corpus label: documents, documents with no vocabulary term, and their share."""
    terms = labelled_line_terms(spark, data_dir)
    run = kw.plan_from_terms(terms, LINE_KEY, [], settings, carry=["corpus_label"])
    empty = F.size("term_ids") == 0
    return run.encoded.groupBy("corpus_label").agg(
        F.count("*").alias("n_docs"), F.count(F.when(empty, 1)).alias("n_empty")
    ).withColumn("share_empty", F.col("n_empty") / F.col("n_docs"))


def corpus_size_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of review-line documents per corpus label and star rating (the N of each keyword run)."""
    docs = line_documents(spark, data_dir)
    return docs.groupBy(corpus_label("file_name").alias("corpus_label"), "star_rating").agg(
        F.count("*").alias("n_docs")
    )


def review_topics(spark: SparkSession, data_dir: str, output: str | None = None, overwrite: bool = False) -> DataFrame:
    """One of up to 20 topics for each review line, from its terms alone; the topics' leading terms are saved as a table."""
    terms = materialize(line_terms(spark, data_dir))
    assigned = materialize(topics.assign_topics(terms, LINE_KEY))
    path = output or f"{run_folder(spark, 'review_topics')}/leading_terms"
    topics.leading_terms(terms, assigned, LINE_KEY).write.mode(write_mode(overwrite)).parquet(path)
    return assigned


def vocabulary_threshold_search(spark: SparkSession, data_dir: str, target: int = TARGET_VOCABULARY) -> DataFrame:
    """Smallest occurrence threshold ``m`` (with ``ceil(m / 10)`` documents) keeping at most ``target`` terms.

    A term survives threshold ``m`` exactly when ``m <= min(term_count, 10 * doc_count)``,
    its cap. So the answer is one more than the ``target + 1``-th largest cap
    (or 1 when there are at most ``target`` terms), found with a bounded top-k
    instead of trying thresholds one by one.
    """
    stats = materialize(kw.corpus_term_stats(line_terms(spark, data_dir)))
    caps = stats.select(F.least(F.col("term_count"), F.col("doc_count") * 10).alias("cap"))
    kth = caps.orderBy(F.col("cap").desc()).limit(target + 1)
    min_count = kth.select(
        F.when(F.count("*") > target, F.min("cap") + 1).otherwise(F.lit(1)).cast("long")
    ).scalar()
    return caps.agg(
        F.count(F.when(F.col("cap") >= min_count, 1)).alias("vocabulary_size"),
        F.count("*").alias("terms_total"),
    ).select(
        min_count.alias("min_count"),
        F.ceil(min_count / 10).cast("long").alias("min_docs"),
        "vocabulary_size",
        "terms_total",
    )


def typed_terms(spark: SparkSession, data_dir: str, reviews: DataFrame | None = None, carry: list[str] | None = None) -> DataFrame:
    """Terms of each row of the typed review table, one document per row (repeats included), saved once."""
    lexicon, stops = language_tables(spark, data_dir)
    rows = reviews if reviews is not None else read_table(spark, data_dir, "reviews")
    docs = rows.withColumn("doc_id", F.monotonically_increasing_id())
    return materialize(kw.document_terms(docs, ["doc_id"], lexicon, stops, carry=carry or []))


def review_keywords_typed(spark: SparkSession, data_dir: str, settings: kw.KeywordSettings = kw.KeywordSettings()) -> DataFrame:
    """Word-cloud keywords of the typed review bodies, every row a document."""
    run = kw.plan_from_terms(typed_terms(spark, data_dir), ["doc_id"], [], settings)
    return run.weights()


def helpful_review_keywords(spark: SparkSession, data_dir: str, settings: kw.KeywordSettings = kw.KeywordSettings()) -> DataFrame:
    """Keyword votes over the typed reviews, counted once per review and once per helpful vote the review got.

    Null and negative helpful votes count as none.
    """
    terms = typed_terms(spark, data_dir, carry=["helpful_votes"])
    run = kw.plan_from_terms(terms, ["doc_id"], [], settings)
    helpful = terms.select("doc_id", F.greatest(F.coalesce("helpful_votes", F.lit(0)), F.lit(0)).alias("helpful_votes"))
    votes = run.top_terms().join(helpful, "doc_id").groupBy("term_id").agg(
        F.count("*").alias("votes"), F.sum("helpful_votes").cast("long").alias("helpful_votes")
    )
    return votes.join(run.vocabulary.select("term_id", "term"), "term_id").select("term", "votes", "helpful_votes")


def keywords_by_star_rating(spark: SparkSession, data_dir: str, settings: kw.KeywordSettings = kw.KeywordSettings()) -> DataFrame:
    """The 50 most voted keywords at each star level, each level its own corpus."""
    terms = typed_terms(spark, data_dir, carry=["star_rating"]).where(F.col("star_rating").between(1, 5))
    run = kw.plan_from_terms(terms, ["star_rating", "doc_id"], ["star_rating"], settings)
    return kw.top_keywords(run.votes(), KEYWORDS_PER_RATING, ["star_rating"])


def winner_review_keywords(spark: SparkSession, data_dir: str, settings: kw.KeywordSettings = WINNER_SETTINGS) -> DataFrame:
    """Keyword votes over each category winner's own reviews (global-prior winners)."""
    reviews = read_table(spark, data_dir, "reviews")
    winners = top_products(reviews).select(*PRODUCT_KEY)
    rows = drop_incomplete(reviews).join(winners, PRODUCT_KEY)
    terms = typed_terms(spark, data_dir, reviews=rows, carry=["product_category"])
    run = kw.plan_from_terms(terms, ["product_category", "doc_id"], ["product_category"], settings)
    top = kw.top_keywords(run.votes(), settings.top_keywords, ["product_category"])
    return top.join(winners, "product_category").select(
        "product_category", "product_parent", "product_title", "term", "votes", "position"
    )
