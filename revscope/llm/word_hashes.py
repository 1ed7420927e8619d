"""Splitting Arrow text columns into 64-bit word hashes with numpy.

Jobs that compare texts word by word (benchmark leaks, repeated passages, near
duplicates) need only know which words are equal. They take the UTF-8 bytes of
an Arrow batch as they are and hash all words of many documents at once, so no
Python string is made per word. Every text is taken whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_NGRAM = np.uint64(0xD1342543DE82EF95)
# Texts of a batch are hashed in pieces of about this many bytes, so that temporary arrays stay small.
PIECE_BYTES = 2 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _fold_table(is_word) -> np.ndarray:
    """Random 64-bit value per byte, 0 for separators; A-Z count as a-z where ``is_word`` says so."""
    codes = np.array([is_word(b) for b in range(256)], dtype=np.int64)
    return np.where(codes >= 0, mix((codes + 1).astype(np.uint64) * _BASE), np.uint64(0))


def _lower(b: int) -> int:
    return b + 32 if 65 <= b <= 90 else b


_SPACE = {9, 10, 11, 12, 13, 32}
# Words between ASCII white space, as written.
SPACED = _fold_table(lambda b: -1 if b in _SPACE else b)
# The same with A-Z lower-cased.
SPACED_LOWER = _fold_table(lambda b: -1 if b in _SPACE else _lower(b))
# Runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z lower-cased.
ALPHANUMERIC_LOWER = _fold_table(lambda b: _lower(b) if b >= 128 or chr(b).isalnum() else -1)


@dataclass
class Words:
    """Words of some texts in order. Text i has words ``first[i]`` to ``first[i + 1]``, end exclusive.

    ``begin`` and ``end`` are byte positions in ``data``, the joined UTF-8 of all texts.
    """

    hashes: np.ndarray
    first: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    data: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def _powers(n: int, base: np.uint64, known: dict = {}) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64. The longest array so far is kept for reuse."""
    have = known.get(int(base))
    if have is None or len(have) < n:
        have = np.full(max(n, PIECE_BYTES), base, dtype=np.uint64)
        have[0] = 1
        known[int(base)] = have = np.multiply.accumulate(have)
    return have[:n]


def text_bytes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of a string column and the offsets of its texts; null counts as empty."""
    text = text.fill_null("")
    wide = pa.types.is_large_string(text.type)
    _, offsets, data = text.buffers()
    if len(text) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(text) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[text.offset : text.offset + len(text) + 1].astype(np.int64)
    joined = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)[at[0] : at[-1]]
    return joined, at - at[0]


def split_words(text: pa.Array, table: np.ndarray) -> Words:
    """Hash the words of each text; ``table`` says which bytes make words and which count as equal."""
    data, at = text_bytes(text)
    n = len(data)
    values = table[data]
    inside = values != 0
    starts = at[:-1][at[:-1] < n]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[starts] = inside[starts]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    lasts = at[1:][at[1:] > 0] - 1
    closes[lasts] = inside[lasts]
    begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _powers(n, _BASE), out=total[1:])
    hashes = mix((total[end] - total[begin]) * _powers(n, _BASE_INVERSE)[begin] + (end - begin).astype(np.uint64))
    return Words(hashes, np.searchsorted(begin, at), begin, end, data)


def ngrams(hashes: np.ndarray, n: int, factor: np.uint64 = _NGRAM) -> np.ndarray:
    """Hash of every run of ``n`` consecutive words, by its first word; runs may span two texts."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    last = len(hashes) - n + 1
    out = hashes[:last].copy()
    for i in range(1, n):
        out *= factor
        out += hashes[i : i + last]
    return mix(out)


def pieces(text: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about ``piece_bytes`` each; a longer text is a range of its own."""
    _, at = text_bytes(text)
    row = 0
    while row < len(text):
        after = max(row + 1, int(np.searchsorted(at, at[row] + piece_bytes, side="right")) - 1)
        yield row, min(after, len(text))
        row = after
