"""A minimal perfect hash over 64-bit keys, built and queried with numpy.

Keys are hashed into a bit array; those alone on their bit are settled, the others
go to the next, smaller array. A key's slot is the number of set bits before its
own, so n keys have exactly the slots 0 to n - 1. Unknown keys also get a slot;
callers tell them by a stored fingerprint.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from revscope.llm.word_hashes import mix

_GAMMA = 2
_MAX_LEVELS = 64


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ np.uint64(0xA0761D6478BD642F)) >> np.uint64(32)).astype(np.uint32)


@dataclass
class PerfectHash:
    """Bits of all levels in a row, the size of each level, and the set bits before each 64-bit word."""

    words: np.ndarray
    sizes: np.ndarray

    def __post_init__(self):
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys`` must be distinct."""
        levels, sizes = [], []
        while len(keys):
            if len(sizes) == _MAX_LEVELS:
                raise ValueError("keys of a perfect hash must be distinct")
            size = -(-_GAMMA * len(keys) // 64) * 64
            place = _place(keys, len(sizes), size)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            keys = keys[~alone[place]]
        return cls(np.concatenate(levels) if levels else np.zeros(0, np.uint64), np.array(sizes, np.int64))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 for some of the keys that were not in the build."""
        slots, open_, start = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            bit = _place(keys[open_], level, int(size)) + start
            word, shift = self.words[bit // 64], (bit % 64).astype(np.uint64)
            found = (word >> shift) & np.uint64(1) == 1
            below = word[found] & ((np.uint64(1) << shift[found]) - np.uint64(1))
            slots[open_[found]] = self.before[bit[found] // 64] + np.bitwise_count(below)
            open_, start = open_[~found], start + size
        return slots
