"""Removing passages that an earlier document already holds, by seed and extend.

A passage counts as repeated from ``window`` words on. Every window has one
anchor: the word n-gram with the smallest hash in it. Equal windows have equal
anchors, so documents that share a passage meet on its anchors.

1. Seed: each document sends its anchors, about a fifth as many as it has words,
   with a hash of the passage around each (all windows of that anchor).
2. Extend: where the whole surrounding passage is also in an earlier document,
   all its windows are repeats. Only where one anchor stands in different
   surroundings, at the edges of a shared passage, are single windows compared.
3. Overlapping repeated windows join to maximal repeats, whose words are removed.

Documents are grouped by a hash of their id into blocks of bounded text. A block
sends each key once, with its smallest document, so a passage that a third of
all documents hold costs one row per block and never meets in one group of all
its documents. Of a common phrase with many different surroundings a block sends two,
which is enough to tell all blocks that single windows have to be compared there. Passages are compared by 64-bit hashes of their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revscope.llm.word_hashes import SPACED, ngrams, pieces, split_words

WINDOW_WORDS = 13
ANCHOR_WORDS = 5
BLOCK_BYTES = 8 << 20
_OTHER = np.uint64(0xA0761D6478BD642F)


class _Block:
    """The words, windows and anchors of a block of documents, sorted by document id."""

    def __init__(self, table: pa.Table, window: int):
        table = table.combine_chunks().sort_by("doc_id")
        self.ids = table["doc_id"].to_numpy()
        text = table["text"].combine_chunks() if isinstance(table["text"], pa.ChunkedArray) else table["text"]
        parts = []
        self.texts, self.n_words = [], []
        for low, high in pieces(text):
            words = split_words(text.slice(low, high - low), SPACED)
            parts.append(self._anchored(words, low, window))
            self.texts.append(words)
            self.n_words.append(words.counts())
        join = lambda i: np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, np.uint64)
        # Per window: document, first word, hash, and the run of windows with the same anchor that it is in.
        self.doc, self.word, self.hash = join(0).astype(np.int64), join(1).astype(np.int64), join(2)
        run_first = np.concatenate([p[3] + before for p, before in zip(parts, np.cumsum([0] + [len(p[0]) for p in parts]))]) if parts else np.zeros(0, np.int64)
        self.run_first, self.run_anchor, self.run_passage = run_first.astype(np.int64), join(4), join(5)
        self.run_of = np.repeat(np.arange(len(self.run_first)), np.diff(np.append(self.run_first, len(self.doc))))
        # Runs whose anchor has several passages in this block, and of these the first and last passage of each anchor.
        order = np.lexsort([self.run_passage, self.run_anchor])
        first = np.flatnonzero(np.diff(self.run_anchor[order], prepend=~self.run_anchor[order[:1]]) != 0)
        last = np.append(first[1:], len(order))[: len(first)] - 1
        several = self.run_passage[order[first]] != self.run_passage[order[last]]
        self.run_mixed = np.zeros(len(order), bool)
        self.run_mixed[order] = np.repeat(several, last - first + 1)
        self.run_outer = np.concatenate([order[first[several]], order[last[several]]])

    @staticmethod
    def _anchored(words, first_doc: int, window: int):
        none = np.zeros(0, np.int64)
        if len(words.hashes) < window:
            return none, none, none.astype(np.uint64), none, none.astype(np.uint64), none.astype(np.uint64)
        owner = words.owners()
        grams = ngrams(words.hashes, ANCHOR_WORDS)
        options = np.lib.stride_tricks.sliding_window_view(grams, window - ANCHOR_WORDS + 1)
        start = np.flatnonzero(owner[: len(options)] == owner[window - 1 :])
        anchor = options.argmin(axis=1)[start] + start
        whole = ngrams(words.hashes, window, _OTHER)[start]
        new = np.ones(len(start), bool)
        new[1:] = (np.diff(anchor) != 0) | (np.diff(owner[start]) != 0)
        first = np.flatnonzero(new)
        # The passage around an anchor is told by its first and last window and their distance.
        last = np.append(first[1:], len(start))[: len(first)] - 1
        span = (last - first + 1).astype(np.uint64)
        passage = (whole[first] * _OTHER + whole[last]) * _OTHER + span
        return owner[start] + first_doc, start - words.first[owner[start]], whole, first, grams[anchor[first]], passage


def _firsts(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the smallest of the documents of each, and the key that each row has."""
    distinct, where = np.unique(keys, return_inverse=True)
    least = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(least, where, docs)
    return distinct, least, where


def _known(keys: np.ndarray, least: np.ndarray, found_keys: np.ndarray, found: np.ndarray) -> np.ndarray:
    """``least``, lowered to what other blocks have for the same key."""
    least = least.copy()
    at = np.searchsorted(keys, found_keys)
    at[at == len(keys)] = 0
    same = keys[at] == found_keys if len(keys) else np.zeros(len(at), bool)
    np.minimum.at(least, at[same], found[same])
    return least


def _as_long(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64), pa.int64())


def _from_long(table: pa.Table, name: str) -> np.ndarray:
    return table[name].to_numpy().astype(np.int64, copy=False).view(np.uint64)


def _seeds(window: int):
    def seeds(table: pa.Table) -> pa.Table:
        block = _Block(table, window)
        key, first = np.unique(block.run_passage, return_index=True)
        _, least, _ = _firsts(block.run_passage, block.ids[block.doc[block.run_first]])
        sent = ~block.run_mixed[first] | np.isin(key, block.run_passage[block.run_outer])
        key, first, least = key[sent], first[sent], least[sent]
        return pa.table({"anchor": _as_long(block.run_anchor[first]), "passage": _as_long(key), "doc_id": pa.array(least, pa.int64())})

    return seeds


def _edge_windows(block: _Block, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Whether each run's whole passage is in an earlier document, and the windows that need comparing singly."""
    docs = block.ids[block.doc[block.run_first]] if len(block.run_first) else np.zeros(0, np.int64)
    passages, least, where = _firsts(block.run_passage, docs)
    least = _known(passages, least, _from_long(answers, "passage"), answers["first_doc"].to_numpy())
    repeated = least[where] < docs
    mixed = block.run_mixed | np.isin(block.run_passage, _from_long(answers, "passage")[answers["mixed"].to_numpy(zero_copy_only=False)])
    return repeated, np.flatnonzero((mixed & ~repeated)[block.run_of]) if len(docs) else np.zeros(0, np.int64)


def _edges(window: int):
    def edges(docs: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(docs, window)
        _, single = _edge_windows(block, answers)
        keys, least, _ = _firsts(block.hash[single], block.ids[block.doc[single]] if len(single) else np.zeros(0, np.int64))
        return pa.table({"window": _as_long(keys), "doc_id": pa.array(least, pa.int64())})

    return edges


def _kept_text(words, row: int, removed: np.ndarray) -> bytes:
    """The words of one text that stay, joined by one space."""
    low, high = words.first[row], words.first[row + 1]
    stay = np.flatnonzero(~removed) + low
    data = words.data
    if len(stay) == 0:
        return b""
    if len(stay) == high - low:
        return b" ".join(data[words.begin[low] : words.end[high - 1]].tobytes().split())
    cut = np.flatnonzero(np.diff(stay) > 1)
    starts, ends = np.append(stay[:1], stay[cut + 1]), np.append(stay[cut], stay[-1:])
    return b" ".join(w for a, b in zip(starts, ends) for w in data[words.begin[a] : words.end[b]].tobytes().split())


def _removal(window: int):
    def removal(docs: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(docs, window)
        whole, single = answers.filter(answers["passage"].is_valid()), answers.filter(answers["window"].is_valid())
        repeated, edge = _edge_windows(block, whole)
        covered = repeated[block.run_of] if len(repeated) else np.zeros(0, bool)
        if len(edge):
            docs_of = block.ids[block.doc[edge]]
            keys, least, where = _firsts(block.hash[edge], docs_of)
            least = _known(keys, least, _from_long(single, "window"), single["first_doc"].to_numpy())
            covered[edge] = least[where] < docs_of
        counts = np.concatenate(block.n_words) if block.n_words else np.zeros(0, np.int64)
        first = np.concatenate([[0], np.cumsum(counts)])
        # +1 where a repeated window starts, -1 after its end: words with a positive sum are removed.
        change = np.zeros(first[-1] + 1, np.int64)
        starts = first[block.doc[covered]] + block.word[covered]
        np.add.at(change, starts, 1)
        np.add.at(change, starts + window, -1)
        removed = np.cumsum(change)[:-1] > 0
        total = np.concatenate([[0], np.cumsum(removed)])
        texts, doc = [], 0
        for words in block.texts:
            for row in range(len(words.first) - 1):
                texts.append(_kept_text(words, row, removed[first[doc] : first[doc + 1]]).decode())
                doc += 1
        return pa.table(
            {
                "doc_id": pa.array(block.ids, pa.int64()),
                "n_words": pa.array(counts, pa.int64()),
                "n_removed": pa.array(total[first[1:]] - total[first[:-1]], pa.int64()),
                "text": pa.array(texts, pa.string()),
            }
        )

    return removal


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Each document without the words of passages that start in a document with a smaller id.

    Returns doc_id, n_words, n_removed and text (the remaining words joined by one space).
    Words are what stands between ASCII white space, compared as written. A passage repeated
    only within one document stays, as do texts of fewer than ``window`` words. Null and empty
    texts have no words. Ids are integers; rows without id are left out, and rows with the same
    id count as one document's versions: neither removes words of the other.
    """
    docs = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")).where("doc_id is not null")
    n_blocks = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    block = F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).alias("block")
    docs = docs.select(block, "doc_id", "text")

    seeds = docs.groupBy("block").applyInArrow(_seeds(window), "anchor bigint, passage bigint, doc_id bigint")
    by_anchor, by_passage = Window.partitionBy("anchor"), Window.partitionBy("anchor", "passage")
    answers = (
        seeds.withColumn("first_doc", F.min("doc_id").over(by_passage))
        .withColumn("mixed", F.min("passage").over(by_anchor) != F.max("passage").over(by_anchor))
        .where("mixed or first_doc < doc_id")
        .select(block, "passage", "first_doc", "mixed")
    )
    edges = docs.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_edges(window), "window bigint, doc_id bigint")
    firsts = (
        edges.withColumn("first_doc", F.min("doc_id").over(Window.partitionBy("window")))
        .where("first_doc < doc_id")
        .select(block, "window", "first_doc")
    )
    both = answers.unionByName(firsts, allowMissingColumns=True)
    return docs.groupBy("block").cogroup(both.groupBy("block")).applyInArrow(
        _removal(window), "doc_id bigint, n_words bigint, n_removed bigint, text string"
    )
