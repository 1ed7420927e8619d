"""Document quality learnt from preferences between pairs of documents.

A Bradley-Terry model gives each document a strength, here a weighted sum of
measures of its text, so that the better document of a pair wins with probability
sigmoid(difference of strengths). The weights come from logistic regression on the
differences of the pair's measures. A cut at a quantile of the training strengths
parts acceptable documents from others.

Every labelled document takes part. The documents are dealt into blocks at random and meet
within their block; each step of the regression adds up one row of sums per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.llm.word_hashes import SPACED_LOWER, pieces, split_words
from revscope.operators.numbering import number_within
from revscope.session import materialize

# Pairs formed per document.
PAIRS_PER_DOC = 8
# Documents of a block, and how many of each class it has at least on average (a rare class is copied to several blocks).
BLOCK_DOCS, CLASS_DOCS = 4096, 256

# Texts are measured in pieces of about this many bytes; every byte takes some 80 bytes of memory meanwhile.
MEASURED_BYTES = 1 << 19

_KINDS = np.zeros(256, np.int64)
for _byte in range(256):
    _char = chr(_byte)
    _KINDS[_byte] = (
        5 if _byte >= 128 else 0 if _char.islower() else 1 if _char.isupper() else 2 if _char.isdigit() else 3 if _char in ".,;:'\"?!()-" else 5 if _char.isspace() else 4
    )
MEASURES = ["capitals", "digits", "punctuation", "symbols", "bare_words", "symbol_runs", "repeats", "near_repeats", "word_length", "words"]


def measures(text: pa.Array) -> np.ndarray:
    """One row of ``MEASURES`` per whole text: shares of characters and words, mean word length and log of the word count."""
    out = np.zeros((len(text), len(MEASURES)))
    for low, high in pieces(text, MEASURED_BYTES):
        words = split_words(text.slice(low, high - low), SPACED_LOWER)
        n, owner, counts = high - low, words.owners(), words.counts()
        kind = _KINDS[words.data]
        before = lambda mask: np.concatenate([[0], np.cumsum(mask)])
        length = words.end - words.begin
        per_doc = lambda values: np.bincount(owner, values, minlength=n)
        inside = lambda mask: (b := before(mask))[words.end] - b[words.begin]
        n_bytes, n_words = np.maximum(per_doc(length), 1), np.maximum(counts, 1)
        shares = [per_doc(inside(kind == k)) / n_bytes for k in (1, 2, 3, 4)]
        letters = inside((kind == 0) | (kind == 1) | (kind == 2) | (words.data >= 128))
        run = np.zeros(len(kind), bool)
        run[1:] = (kind[1:] == 4) & (kind[:-1] == 4)
        repeats = []
        for reach in (1, 2):
            same = np.zeros(len(owner))
            same[reach:] = (words.hashes[reach:] == words.hashes[:-reach]) & (owner[reach:] == owner[:-reach])
            repeats.append(per_doc(same) / n_words)
        out[low:high] = np.column_stack(
            [*shares, per_doc(letters == 0) / n_words, per_doc(inside(run) > 0) / n_words, *repeats, per_doc(length) / n_words / 10, np.log1p(counts) / 10]
        )
    # Square roots spread the small shares, where most of the difference lies.
    return np.sqrt(out)


@dataclass
class QualityModel:
    """Weights of the measures, and the strength that scores one half."""

    weights: np.ndarray
    cut: float

    def scores(self, text: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(measures(text) @ self.weights - self.cut, -500, 500)))


def _differences(better: np.ndarray, worse: np.ndarray, pairs_per_doc: int, seed: int = 0) -> np.ndarray:
    """Measures of a better less those of a worse document, for random pairs; each document is in ``pairs_per_doc`` or more."""
    rng = np.random.default_rng(seed)
    n = pairs_per_doc * max(len(better), len(worse))
    dealt = lambda docs: docs[rng.permuted(np.resize(np.arange(len(docs)), n))]
    return dealt(better) - dealt(worse)


def _loss_sums(difference: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Number of pairs, and the sums of their loss's gradient and curvature, in one row."""
    lose = 1 / (1 + np.exp(np.clip(difference @ weights, -500, 500)))
    curvature = (difference * (lose * (1 - lose))[:, None]).T @ difference
    return np.concatenate([[len(difference)], -difference.T @ lose, curvature.ravel()])


def _minimise(sums: Callable[[np.ndarray], np.ndarray], size: int, penalty: float) -> np.ndarray:
    """The weights of least logistic loss by Newton's method; ``sums`` gives the loss sums of all pairs at some weights."""
    weights = np.zeros(size)
    for _ in range(30):
        n, gradient, curvature = np.split(sums(weights), [1, 1 + size])
        slope = penalty * weights + gradient / n
        step = np.linalg.solve(curvature.reshape(size, size) / n + penalty * np.eye(size), slope)
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_preferences(better: np.ndarray, worse: np.ndarray, pairs_per_doc: int = PAIRS_PER_DOC, penalty: float = 1e-3) -> np.ndarray:
    """Weights under which documents of ``better`` beat those of ``worse``."""
    difference = _differences(better, worse, pairs_per_doc)
    return _minimise(lambda weights: _loss_sums(difference, weights), better.shape[1], penalty)


def _matrix(rows: bytes) -> np.ndarray:
    return np.frombuffer(rows, np.float64).reshape(-1, len(MEASURES))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = pa.array([row.tobytes() for row in measures(batch.column("text"))], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("key"), values], ["key", "measures"])


def _block(table: pa.Table) -> pa.Table:
    """One row with the measures of a block's better and worse documents."""
    table = table.sort_by([("label", "ascending"), ("place", "ascending"), ("measures", "ascending")])
    label, rows = table["label"].to_numpy(), table["measures"].to_pylist()
    cut = int(np.searchsorted(label, 1))
    return pa.table({"block": table["block"][:1], "better": pa.array([b"".join(rows[cut:])], pa.binary()), "worse": pa.array([b"".join(rows[:cut])], pa.binary())})


def _fit_on_blocks(blocks: DataFrame, penalty: float = 1e-3) -> np.ndarray:
    """As :func:`fit_preferences`, over the pairs within every block."""

    def sums(weights: np.ndarray) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [
                    _loss_sums(_differences(_matrix(r["better"]), _matrix(r["worse"]), PAIRS_PER_DOC, r["block"]), weights)
                    for r in batch.to_pylist()
                    if r["better"] and r["worse"]
                ]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array([np.sum(found, axis=0)], pa.list_(pa.float64()))], ["sums"])

        return np.sum([r.sums for r in blocks.mapInArrow(add, "sums array<double>").collect()], axis=0)

    return _minimise(sums, len(MEASURES), penalty)


def train_quality_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> QualityModel:
    """Fit on all documents that ``labels`` marks 0 or 1.

    The cut lies where as many of these documents are below it as have label 0. Rows with a null
    key or label are not used. Without both classes there is no preference: every document then
    scores one half.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).dropDuplicates(["key"])
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).where("key is not null")
    # Texts are measured where they are read, so that the join with the labels moves only their measures.
    measured = texts.mapInArrow(_measured, texts.select("key", F.lit(b"").alias("measures")).schema)
    marked = materialize(measured.join(known, "key").select("label", F.xxhash64("key").alias("place"), "measures"))
    total = {r.label: r["count"] for r in marked.groupBy("label").count().collect()}
    if len(total) < 2:
        return QualityModel(np.zeros(len(MEASURES)), 0.0)

    n_blocks = ceil(sum(total.values()) / BLOCK_DOCS)
    copies = [min(n_blocks, ceil(CLASS_DOCS * n_blocks / total[wanted])) for wanted in (0, 1)]
    others = F.explode(F.sequence(F.lit(0), F.when(F.col("label") == 0, copies[0]).otherwise(copies[1]) - 1)).alias("copy")
    dealt = marked.select("*", others).withColumn("block", F.pmod(F.pmod("place", F.lit(n_blocks)) + F.col("copy"), F.lit(n_blocks)).cast("bigint"))
    blocks = dealt.drop("copy").groupBy("block").applyInArrow(_block, "block bigint, better binary, worse binary")
    weights = _fit_on_blocks(materialize(blocks))

    def strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_matrix(b"".join(batch.column("measures").to_pylist())) @ weights)], ["strength"])

    ordered = number_within(marked.select("measures").mapInArrow(strengths, "strength double"), [], [F.col("strength").asc()], "rank", start=0)
    cut = ordered.where(F.col("rank").isin(total[0] - 1, total[0])).agg(F.avg("strength")).first()[0]
    return QualityModel(weights, cut)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Each document (``doc``, a struct of all its columns) with its ``score`` from 0 to 1, higher for better.

    Only the whole text counts. Null, empty and blank texts score as texts without words.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(model.scores(batch.column("doc").field(text)))], ["doc", "score"])

    return rows.mapInArrow(score, rows.select("doc", F.lit(0.0).alias("score")).schema)


def keep_good_documents(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """The documents that score one half or more, with all their columns."""
    return score_quality(docs, model, text).where("score >= 0.5").select("doc.*")
