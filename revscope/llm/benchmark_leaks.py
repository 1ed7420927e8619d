"""Finding and removing documents that contain benchmark passages, by suffix arrays.

Every task sorts the suffixes of its shard of documents by their first words and
looks up every suffix of the test items by binary search. All documents that
hold a passage then stand next to each other, so each occurrence is found with
its place. A document stays in one row throughout and nothing is shuffled.

Every place of a document counts once, however many items hold the passage; the
items are then looked up for the different passages of a document. Repetitive texts
and an instruction that thousands of items share so take no more room than others.

Test items are sent to the tasks in blocks of at most ``ITEM_BLOCK_BYTES`` of
text; a larger benchmark takes several passes over the documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.llm.word_hashes import ALPHANUMERIC_LOWER, Words, ngrams, pieces, split_words

WINDOW_WORDS = 10
ITEM_BLOCK_BYTES = 32 << 20
SHARD_BYTES = 4 << 20
MATCHES_TYPE = "array<struct<item_id:string,item_word:int,doc_word:int,n_words:int>>"
# Item ids in one batch that a task returns.
BATCH_ITEMS = 1 << 20
_MATCH = pa.struct([("item_id", pa.string()), ("item_word", pa.int32()), ("doc_word", pa.int32()), ("n_words", pa.int32())])


class ItemSuffixes:
    """The suffixes of test items that start a window, cut to the window's length.

    A window is ``size`` consecutive words of an item; an item with fewer words is one window.
    Equal windows are looked up once. ``item`` and ``offset`` are a window's place in the longest
    item that holds it; all its items stand in ``holders`` from ``holder_first`` on.
    """

    def __init__(self, item_ids: list[str | None], texts: list[str | None], size: int):
        words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC_LOWER)
        counts = words.counts()
        length = np.minimum(counts, size)
        n_windows = np.where(counts > 0, counts - length + 1, 0)
        item = np.repeat(np.arange(len(texts)), n_windows)
        offset = np.arange(len(item)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
        start = words.first[:-1][item] + offset
        padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
        rows = padded[start[:, None] + np.arange(size)] if len(start) else np.zeros((0, size), np.uint64)
        rows[np.arange(size) >= length[item][:, None]] = 0
        self.size = size
        self.windows, group = np.unique(rows, axis=0, return_inverse=True)
        group = group.ravel()
        order = np.lexsort([offset, item, -counts[item], group])
        first = order[np.searchsorted(group[order], np.arange(len(self.windows)))]
        self.item, self.offset = item[first], offset[first]
        held = np.unique(group * len(texts) + item)
        self.holders = held % max(1, len(texts))
        self.holder_first = np.searchsorted(held, np.arange(len(self.windows) + 1) * len(texts))
        self.item_ids = np.array(item_ids, dtype=object)
        self.lengths = (self.windows != 0).sum(axis=1)
        pairs = self.windows[self.lengths > 1]
        self.starts = np.unique(ngrams(pairs[:, :2].ravel(), 2)[::2]) if len(pairs) else np.zeros(0, np.uint64)
        self.single = np.unique(self.windows[self.lengths == 1][:, 0])

    def items_with(self, windows: np.ndarray) -> np.ndarray:
        """The items that hold any of these windows."""
        held = np.zeros(len(self.item_ids), bool)
        step = 1 + BATCH_ITEMS // (1 + len(held))
        for low in range(0, len(windows), step):
            first, n = self.holder_first[windows[low : low + step]], np.diff(self.holder_first)[windows[low : low + step]]
            held[self.holders[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())]] = True
        return np.flatnonzero(held)


def _member(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which values occur in the sorted array ``among``; a bit table rules out most before the search."""
    if not len(among):
        return np.zeros(len(values), bool)
    bits = np.uint64(max(16, int(len(among)).bit_length() + 5))
    table = np.zeros(1 << int(bits), bool)
    table[among >> (np.uint64(64) - bits)] = True
    found = table[values >> (np.uint64(64) - bits)]
    maybe = np.flatnonzero(found)
    at = np.minimum(np.searchsorted(among, values[maybe]), len(among) - 1)
    found[maybe] = among[at] == values[maybe]
    return found


def _sorts_before(rows: np.ndarray, windows: np.ndarray, lengths: np.ndarray, or_equal: bool) -> np.ndarray:
    """Whether each suffix sorts before its window, comparing as many words as the window has."""
    unequal = (rows != windows) & (np.arange(windows.shape[1]) < lengths[:, None])
    first = unequal.argmax(axis=1)
    line = np.arange(len(rows))
    return np.where(unequal[line, first], rows[line, first] < windows[line, first], or_equal)


def _bound(stream: np.ndarray, suffixes: np.ndarray, tests: ItemSuffixes, after_equal: bool) -> np.ndarray:
    """Binary search of all test windows in the suffix array at once."""
    low, high = np.zeros(len(tests.windows), np.int64), np.full(len(tests.windows), len(suffixes), np.int64)
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        rows = stream[suffixes[middle][:, None] + np.arange(tests.size)]
        right = _sorts_before(rows, tests.windows[open_], tests.lengths[open_], after_equal)
        low[open_[right]] = middle[right] + 1
        high[open_[~right]] = middle[~right]
        open_ = open_[low[open_] < high[open_]]
    return low


def _occurrences(words: Words, tests: ItemSuffixes) -> tuple[np.ndarray, ...]:
    """Document, word position and number of the window, for each place where one occurs."""
    n_docs = len(words.first) - 1
    # A zero after each document ends its suffixes; no word hashes to zero in practice.
    stream = np.zeros(len(words.hashes) + n_docs + tests.size, np.uint64)
    place = np.arange(len(words.hashes)) + words.owners()
    stream[place] = words.hashes
    # Suffixes that start with no pair of words from the tests cannot match and are left out of the array.
    useful = _member(words.hashes, tests.single)
    pairs = ngrams(words.hashes, 2)
    useful[: len(pairs)] |= _member(pairs, tests.starts)
    suffixes = place[useful]
    suffixes = suffixes[np.lexsort([stream[suffixes + i] for i in reversed(range(tests.size))])]
    low, high = _bound(stream, suffixes, tests, False), _bound(stream, suffixes, tests, True)
    window = np.repeat(np.arange(len(low)), high - low)
    found = suffixes[np.arange(len(window)) + np.repeat(low - np.cumsum(high - low) + high - low, high - low)]
    first_place = words.first[:-1] + np.arange(n_docs)
    doc = np.searchsorted(first_place, found, side="right") - 1
    return doc, found - first_place[doc], window


def _longest(doc: np.ndarray, doc_word: np.ndarray, window: np.ndarray, tests: ItemSuffixes) -> tuple[np.ndarray, ...]:
    """Merge windows that continue each other in both texts into the longest verbatim matches."""
    item, item_word, length = tests.item[window], tests.offset[window], tests.lengths[window]
    order = np.lexsort([doc_word, doc_word - item_word, item, doc])
    doc, doc_word, item, item_word, length = (x[order] for x in (doc, doc_word, item, item_word, length))
    new = np.ones(len(doc), bool)
    new[1:] = (np.diff(doc) != 0) | (np.diff(item) != 0) | (np.diff(doc_word) != 1) | (np.diff(item_word) != 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc))[: len(first)] - 1
    return doc[first], doc_word[first], item[first], item_word[first], doc_word[last] - doc_word[first] + length[last]


def _items_per_doc(doc: np.ndarray, window: np.ndarray, n_docs: int, tests: ItemSuffixes) -> list[np.ndarray]:
    """The items that each document holds windows of; documents with the same windows share one array."""
    pairs = np.unique(doc * len(tests.windows) + window)
    first = np.searchsorted(pairs, np.arange(n_docs + 1) * len(tests.windows))
    known = {b"": np.zeros(0, np.int64)}
    out = []
    for low, high in zip(first[:-1], first[1:]):
        windows = pairs[low:high] % max(1, len(tests.windows))
        if (key := windows.tobytes()) not in known:
            known[key] = tests.items_with(windows)
        out.append(known[key])
    return out


def _hashed(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words and the number of words of each text; the words' places are let go."""
    words = split_words(text, ALPHANUMERIC_LOWER)
    return words.hashes, words.counts()


def matches_in(text: pa.Array, tests: ItemSuffixes) -> Iterator[tuple[int, np.ndarray, pa.Array, pa.Array]]:
    """Matches with the test items, for some texts at a time.

    Yields how many texts come next, and for each of them its number of words, its longest matches and
    the ids of all items it holds a window of.
    """
    for low, high in pieces(text, SHARD_BYTES):
        hashes, counts = zip(*(_hashed(text.slice(a + low, b - a)) for a, b in pieces(text.slice(low, high - low))))
        n_words = np.concatenate(counts)
        none = np.zeros(0, np.int64)
        words = Words(np.concatenate(hashes), np.concatenate([[0], np.cumsum(n_words)]), none, none, none)
        occurrences = _occurrences(words, tests)
        doc, doc_word, item, item_word, length = _longest(*occurrences, tests)
        values = pa.StructArray.from_arrays(
            [pa.array(tests.item_ids[item], pa.string()), *(pa.array(x.astype(np.int32)) for x in (item_word, doc_word, length))],
            fields=list(_MATCH),
        )
        matches = pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(len(n_words) + 1)).astype(np.int32)), values)
        items = _items_per_doc(occurrences[0], occurrences[2], len(n_words), tests)
        part = np.cumsum([len(i) for i in items]) // BATCH_ITEMS
        for rows in np.split(np.arange(len(items)), np.flatnonzero(np.diff(part)) + 1):
            ends = np.cumsum([0] + [len(items[r]) for r in rows]).astype(np.int32)
            ids = pa.array(tests.item_ids[np.concatenate([items[r] for r in rows])], pa.string())
            yield len(rows), n_words[rows], matches.slice(rows[0], len(rows)), pa.ListArray.from_arrays(pa.array(ends), ids)


def _item_blocks(items: DataFrame, item_key: str, text: str, size: int) -> Iterator[ItemSuffixes]:
    """The test items in blocks of bounded size, dealt by the hash of their text."""
    items = items.select(F.col(item_key).cast("string").alias("item_id"), F.col(text).alias("text")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + 2 * total // ITEM_BLOCK_BYTES if total > ITEM_BLOCK_BYTES else 1
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block).collect()
        yield ItemSuffixes([r.item_id for r in rows], [r.text for r in rows], size)


def _searcher(tests, text: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, row = batch.column("doc"), 0
            for n_rows, n_words, found, items in matches_in(doc.field("row").field(text), tests.value):
                yield pa.RecordBatch.from_arrays([doc.slice(row, n_rows), pa.array(n_words, pa.int64()), found, items], ["doc", "n_words", "found", "found_items"])
                row += n_rows

    return search


def find_benchmark_matches(
    docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS
) -> DataFrame:
    """Each document with its word count and its longest verbatim matches with benchmark items.

    Returns ``doc`` (a struct of all input columns, whatever their names), ``n_words``, ``matches`` and
    ``items``. ``matches`` is an array of (item_id, item_word, doc_word, n_words) of at least ``window``
    words, or of the whole item if that is shorter. A passage that several items hold is listed once, for
    the longest of them; ``items`` has the ids of all. Words are runs of letters, digits and non-ASCII
    characters, compared without regard to A-Z case. A null or empty text has no words and no
    matches; items without words match nothing; repeated rows are each judged alike. An item
    without id matches under a null id.
    """
    spark = docs.sparkSession
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    no_matches, no_items = F.array().cast(MATCHES_TYPE), F.array().cast("array<string>")
    out = docs.select(F.struct(row, no_matches.alias("matches"), no_items.alias("items")).alias("doc"))
    schema = out.select(
        "doc", F.lit(0).cast("bigint").alias("n_words"), F.lit(None).cast(MATCHES_TYPE).alias("found"), F.lit(None).cast("array<string>").alias("found_items")
    ).schema
    for tests in _item_blocks(items, item_key, item_text, window):
        found = out.select("doc").mapInArrow(_searcher(spark.sparkContext.broadcast(tests), text), schema)
        matches, ids = F.concat("doc.matches", "found").alias("matches"), F.concat("doc.items", "found_items").alias("items")
        out = found.select(F.struct("doc.row", matches, ids).alias("doc"), "n_words")
    return out.select(F.col("doc.row").alias("doc"), "n_words", "doc.matches", F.array_distinct("doc.items").alias("items"))


def hit_words(matches: str = "matches"):
    """Number of document words that lie in at least one match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m.doc_word.alias("a"), (m.doc_word + m.n_words).alias("b"))))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n"))
    return F.aggregate(
        spans,
        start,
        lambda acc, s: F.struct(
            F.greatest(acc.end, s.b).alias("end"), (acc.n + F.greatest(s.b - F.greatest(acc.end, s.a), F.lit(0))).alias("n")
        ),
        lambda acc: acc.n,
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The documents that hold no benchmark passage, with their columns unchanged."""
    return find_benchmark_matches(docs, items, text).where(F.size("matches") == 0).select("doc.*")
