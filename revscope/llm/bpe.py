"""Byte-pair encoding and decoding of whole texts, without a tokenizer library.

The encoder finds all vocabulary tokens in a word with an Aho-Corasick automaton
and takes the longest at each place, going back when no token fits. Two tokens may
stand side by side only if merging their joined text by rank would leave the same
two; this is looked up in a table of pairs. A sequence whose neighbours all fit is
the one that the merges give, and each place is left at most once, so a word takes
linear time.

Decoding joins the tokens' texts from one byte array with an offset per id.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.llm.word_cache import WordCache
from revscope.llm.word_hashes import pieces

# How the vocabulary's words are cut: contractions, letters, single digits, other symbols.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
WORD_END = "</w>"
# A word's last character counts as another one than elsewhere; it is moved up by this much.
_LAST = 0x10000
_MAX_PAIRS = 200_000


def byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def _marked(token: str) -> str:
    """A vocabulary entry as the encoder matches it, its word end folded into the last character."""
    if token.endswith(WORD_END) and len(token) > len(WORD_END):
        token = token[: -len(WORD_END)]
        return token[:-1] + chr(ord(token[-1]) + _LAST)
    return token


class BytePairEncoder(WordCache):
    """Encoder for a vocabulary file with byte-level tokens and word ends."""

    def __init__(self, vocabulary_json: str):
        spec = json.loads(vocabulary_json)
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        super().__init__(added)
        vocabulary = spec["model"]["vocab"]
        self.characters = byte_characters()
        self.automaton = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            marked = _marked(token)
            self.automaton.add_word(marked, (i, len(marked)))
        self.automaton.make_automaton()
        # For each pair that merges, its rank; for each merged token, its rank and two parts.
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocabulary[left], vocabulary[right]
            self.rank[pair] = rank
            self.parts.setdefault(vocabulary[left + right], (rank, *pair))
        self.pairs: dict[tuple[int, int], bool] = {}

    def _edge(self, token: int, side: int) -> Iterator[tuple[int, float]]:
        """The tokens that stand at one edge while ``token`` is built, each with the rank of the merge that ends it."""
        until = float("inf")
        while True:
            yield token, until
            if token not in self.parts:
                return
            until, token = self.parts[token][0], self.parts[token][side]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging leaves these two neighbours as they are: no merge across comes before theirs."""
        known = self.pairs.get((left, right))
        if known is None:
            known = not any(
                (rank := self.rank.get((a, b))) is not None and rank < a_until and rank <= b_until
                for a, a_until in self._edge(left, 2)
                for b, b_until in self._edge(right, 1)
            )
            if len(self.pairs) > _MAX_PAIRS:
                self.pairs.clear()
            self.pairs[left, right] = known
        return known

    def encode_word(self, word: str) -> list[int]:
        """The ids of one word, given as byte characters with the last one marked."""
        options: list[list[tuple[int, int]]] = [[] for _ in word]
        for end, (token, length) in self.automaton.iter(word):
            options[end + 1 - length].append((token, length))
        # Options are in order of length, so the longest is taken from the end.
        ids: list[int] = []
        starts: list[int] = []
        dead = bytearray(len(word) + 1)
        at = 0
        while at < len(word):
            while options[at]:
                token, length = options[at].pop()
                if not dead[at + length] and (not ids or self.compatible(ids[-1], token)):
                    ids.append(token)
                    starts.append(at)
                    at += length
                    break
            else:
                # Nothing fits here after the only sequence that leads here.
                dead[at] = 1
                ids.pop()
                at = starts.pop()
        return ids

    def encode_piece(self, piece: str) -> Iterator[int]:
        piece = "".join(c.lower() for c in unicodedata.normalize("NFC", piece))
        for word in WORD.findall(piece):
            characters = "".join(self.characters[b] for b in word.encode())
            yield from self.encode_word(characters[:-1] + chr(ord(characters[-1]) + _LAST))


class TokenDecoder:
    """The texts of all tokens in one byte array, each followed by a space, with an offset per id."""

    def __init__(self, vocabulary_json: str):
        spec = json.loads(vocabulary_json)
        texts = {i: token for token, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        joined = [(texts.get(i, "") + " ").encode() for i in range(max(texts) + 1)]
        self.token_bytes = np.frombuffer(b"".join(joined), np.uint8)
        self.token_first = np.cumsum([0, *map(len, joined)])

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' texts, word ends included, joined by single spaces, in UTF-8."""
        if not len(ids):
            return b""
        first, length = self.token_first[ids], self.token_first[ids + 1] - self.token_first[ids]
        end = np.cumsum(length)
        return self.token_bytes[np.arange(end[-1]) + np.repeat(first - end + length, length)][:-1].tobytes()


@lru_cache(maxsize=1)
def encoder(vocabulary_json: str) -> BytePairEncoder:
    """One encoder per Python worker, kept with its known words from task to task."""
    return BytePairEncoder(vocabulary_json)


@lru_cache(maxsize=1)
def decoder(vocabulary_json: str) -> TokenDecoder:
    return TokenDecoder(vocabulary_json)


def encode_texts(docs: DataFrame, vocabulary_json: str, text: str = "text") -> DataFrame:
    """The token ids of each document, with ``doc``, a struct of its other columns.

    ``ids`` holds little-endian unsigned 32-bit integers. Null and empty texts have no ids.
    Texts are encoded whole, whatever their length.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary_json)
    others = [F.col(f"`{c}`") for c in docs.columns if c != text] or [F.lit(None).cast("string").alias("none")]
    rows = docs.select(F.struct(*others).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("ids"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(vocabulary.value)
        for batch in batches:
            for low, high in pieces(batch.column("ids")):
                part = batch.slice(low, high - low)
                ids = [own.encode(t) for t in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(ids, pa.binary())], ["doc", "ids"])

    return rows.mapInArrow(encode, rows.select("doc", F.col("ids").cast("binary")).schema)


def decode_ids(encoded: DataFrame, vocabulary_json: str) -> DataFrame:
    """Adds ``decoded``, the text of the tokens in ``ids``; null ids decode to null."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(vocabulary_json)
    rows = encoded.select(F.struct(*[F.col(f"`{c}`") for c in encoded.columns]).alias("row"), F.col("ids").alias("decoded"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = decoder(vocabulary.value)
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                texts = [None if i is None else own.decode(np.frombuffer(i, "<u4").astype(np.int64)).decode() for i in part.column("decoded").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.string())], ["row", "decoded"])

    return rows.mapInArrow(decode, rows.select("row", F.col("decoded").cast("string")).schema).select("row.*", "decoded")
