"""Grouping spelling variants: words that differ by one letter, and the form each one stands for.

1. Words are counted over all texts by Spark, combined within each task first.
2. The alphabet is cut into ``PARTS`` parts, and a word's length is taken in each.
   Words of equal lengths form a block. One edit changes a length by at most one, so a
   block is compared only with itself and its adjacent blocks.
3. A task turns words into counts of their letters. One matrix product of two such
   tables gives all squared distances at once. One inserted or deleted letter moves
   the counts by 1, one replaced letter by 2, so only pairs up to 2 can be near.
   These are then compared letter by letter.
4. A task returns one row per word with its number of near words and the most
   frequent of them, never the pairs.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.session import materialize

LETTERS = "a-zA-ZÀ-ÿ"
MIN_LETTERS, MIN_COUNT = 6, 5
# A form is at least this many times as frequent as its variant.
FORM_RATIO = 5
PARTS = 4
# A larger block is dealt to several tasks.
BLOCK_WORDS = 16_384
# Letters are counted in this many columns, by code point; letters that share one only let more pairs through.
COLUMNS = 32
_TILE_CELLS = 4 << 20
_NEAR = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form_n", pa.int64()), ("form", pa.string())])


def find_words(docs: DataFrame, text: str = "text", keep: Sequence[str] = (), min_letters: int = MIN_LETTERS) -> DataFrame:
    """One row for each ``word`` of at least ``min_letters`` letters in each text, with the columns named in ``keep``.

    A word is an unbroken run of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z lower-cased.
    Null and empty texts have no words.
    """
    # Matching from the left, a run is taken whole; what is left of a shorter one is too short as well.
    runs = F.regexp_extract_all(F.col(f"`{text}`"), F.lit(f"[{LETTERS}]{{{min_letters},}}"), F.lit(0))
    lower = F.when(F.col("run").rlike("[A-Z]"), F.translate("run", string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.col("run"))
    return docs.select(*keep, F.explode(runs).alias("run")).select(*keep, lower.alias("word"))


def count_words(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Distinct words of at least ``min_letters`` letters that occur at least ``min_count`` times: ``word`` and ``n``."""
    counts = words.where(F.char_length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= min_count)


class _Letters:
    """Words of one length: their code points, one row each, and how often each letter occurs."""

    def __init__(self, table: pa.Table):
        self.words, self.n = table["word"].combine_chunks(), table["n"].to_numpy()
        self.codes = np.frombuffer("".join(self.words.to_pylist()).encode("utf-32-le"), "<u4").reshape(len(self.n), -1)
        cell = np.arange(len(self.n))[:, None] * COLUMNS + self.codes % COLUMNS
        counts = np.bincount(cell.ravel(), minlength=len(self.n) * COLUMNS).reshape(-1, COLUMNS)
        # Squares of counts stay exact: below 2**23 in single precision, else in double.
        self.counts = counts.astype(np.float32 if self.codes.shape[1] < 2_000 else np.float64)
        self.half_square = (self.counts**2).sum(axis=1, keepdims=True) / 2


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words ``a`` become words ``b``, of the same length or one letter longer, by exactly one edit."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    from_start = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    from_end = np.logical_and.accumulate(a[:, ::-1] == b[:, :0:-1], axis=1).sum(axis=1)
    return from_start + from_end >= a.shape[1]


def _near_pairs(a: _Letters, b: _Letters) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` whose words are one edit apart."""
    # With two more columns the product is 1 less half the squared distance.
    one = np.ones_like
    left = np.hstack([a.counts, 1 - a.half_square, one(a.half_square)])
    right = np.hstack([b.counts, one(b.half_square), -b.half_square]).T
    rows, columns = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    height, step = 1 + _TILE_CELLS // (1 + len(b.n)), 1 + _TILE_CELLS // b.codes.shape[1]
    for low in range(0, len(a.n), height):
        close = np.flatnonzero(left[low : low + height] @ right >= 0)
        for first in range(0, len(close), step):
            i, j = np.divmod(close[first : first + step], len(b.n))
            near = _one_edit(a.codes[i + low], b.codes[j])
            rows.append(i[near] + low)
            columns.append(j[near])
    return np.concatenate(rows), np.concatenate(columns)


def _best_near(words: _Letters, others: _Letters, i: np.ndarray, j: np.ndarray) -> pa.Table:
    """For each word its number of near words among ``others`` and the most frequent, ties to the smaller."""
    # Arrow sorts strings by their UTF-8 bytes, which is the order of code points.
    place = np.empty(len(others.n), np.int64)
    place[pc.sort_indices(others.words).to_numpy()] = np.arange(len(others.n))
    order = np.lexsort([place[j], -others.n[j], i])
    word, first, count = np.unique(i[order], return_index=True, return_counts=True)
    best = j[order][first]
    return pa.table([words.words.take(pa.array(word)), pa.array(count), pa.array(others.n[best]), others.words.take(pa.array(best))], schema=_NEAR)


def _compare(table: pa.Table) -> pa.Table:
    """Near words between a block and others: of its own words (side 1), of adjacent blocks as long (2) or longer (3)."""
    out = [_NEAR.empty_table()]
    sides = [table.filter(pc.equal(table["side"], side)) for side in range(4)]
    if sides[0].num_rows:
        block = _Letters(sides[0])
        for side in (1, 2, 3):
            if sides[side].num_rows:
                others = _Letters(sides[side])
                i, j = _near_pairs(block, others)
                out.append(_best_near(block, others, i, j))
                # Within a block each word has its own turn; others meet this block only here.
                if side > 1:
                    out.append(_best_near(others, block, j, i))
    return pa.concat_tables(out)


def _lengths() -> Column:
    """How many letters of a word are in each part of the alphabet; the last part takes all that no other has."""
    letters = [chr(c) for c in (*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100))]
    inside = [F.char_length("word") - F.char_length(F.translate("word", "".join(letters[part::PARTS]), "")) for part in range(PARTS - 1)]
    return F.array(*inside, F.char_length("word") - sum(inside))


def near_words(counts: DataFrame) -> DataFrame:
    """For each word with a near word: ``n_near``, and ``form`` and ``form_n``, the most frequent near word and its count.

    ``counts`` holds distinct words (``word``) and their counts (``n``).
    """
    words = counts.select("word", "n", _lengths().alias("block"))
    # An adjacent block has one letter more in one part, and perhaps one less in a later part.
    more = np.eye(PARTS, dtype=int)
    steps = [(1, [0] * PARTS), *((3, list(one)) for one in more.tolist())]
    steps += [(2, (more[i] - more[j]).tolist()) for i in range(PARTS) for j in range(i + 1, PARTS)]
    steps = F.array(*[F.struct(F.lit(side).alias("side"), F.array(*map(F.lit, step)).alias("step")) for side, step in steps])
    others = words.select("word", "n", "block", F.explode(steps).alias("to"))
    others = others.select("word", "n", "to.side", F.zip_with("block", "to.step", lambda n, step: n - step).alias("block"))

    # Both the words of a block and those they are compared with are dealt out if there are many.
    n_parts = lambda n: F.ceil(F.count("*") / BLOCK_WORDS).cast("int").alias(n)
    sizes = words.groupBy("block").agg(n_parts("n_own")).join(others.groupBy("block").agg(n_parts("n_others")), "block")
    sizes = materialize(sizes)
    dealt = lambda n: F.pmod(F.xxhash64("word"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = words.join(sizes, "block").select("block", dealt("n_own").alias("own"), every("n_others").alias("other"), F.lit(0).alias("side"), "word", "n")
    others = others.join(sizes, "block").select("block", every("n_own").alias("own"), dealt("n_others").alias("other"), "side", "word", "n")
    task = ["block", "own", "other"]
    n_tasks = max(64, counts.count() // 4096)
    sides = own.unionByName(others).repartition(n_tasks, *task)
    found = sides.groupBy(*task).applyInArrow(_compare, "word string, n_near bigint, form_n bigint, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("minus_n"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.minus_n")).alias("form_n")
    )


def _with_roots(words: DataFrame) -> DataFrame:
    """Add ``root``, where following ``form`` from each word ends.

    Counts grow by ``FORM_RATIO`` with each step, which bounds the number of steps. Each round
    doubles how far every word looks ahead.
    """
    largest = words.agg(F.max("n")).first()[0] or 1
    steps = math.log(largest, FORM_RATIO)
    ahead = words.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1.0, steps)))):
        next_ = ahead.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ahead = materialize(ahead.join(next_, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return words.join(ahead, "word", "left").withColumn("root", F.coalesce("root", "word"))


def group_spelling_variants(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Every frequent word with its near words, its form and the root of its group of variants.

    ``words`` holds a row for each occurrence of a word, as :func:`find_words` returns them; repeated
    rows count each time and nulls are left out. Returns word, form, root, n, n_near and form_n. Two words
    are near if one inserted, deleted or replaced letter makes them equal. A word's ``form`` is its
    most frequent near word (ties: the smallest by code points) if that occurs at least ``FORM_RATIO``
    times as often, else null, as is ``form_n``. ``root`` is reached by following forms to the last;
    a word without form is its own root. A table without frequent words gives no rows.
    """
    counts = materialize(count_words(words, min_letters, min_count))
    found = counts.join(near_words(counts), "word", "left")
    is_form = F.col("form_n") >= FORM_RATIO * F.col("n")
    found = found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *[F.when(is_form, F.col(c)).alias(c) for c in ("form", "form_n")]
    )
    return _with_roots(materialize(found)).select("word", "form", "root", "n", "n_near", "form_n")
