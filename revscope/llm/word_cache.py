"""Encoding texts word by word with a bounded memory of words seen.

Tokenizers that drop white space encode each stretch between white space on its
own, so a text's ids are those of its words in order. Most words of a corpus
have occurred before; only new ones go through the encoder.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterable

_FORMATS = [struct.Struct(f"<{n}I") for n in range(16)]
_SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum())


def _ends_in_letter(word: bytes) -> bool:
    """Whether a word in UTF-8 ends in a-z or in a letter from U+00C0 to U+00FF; the signs for times and division are none."""
    return 97 <= word[-1] <= 122 or (word[-2:-1] == b"\xc3" and word[-1] not in b"\x97\xb7")


class WordCache(dict):
    """Maps words (UTF-8) to their ids as little-endian 32-bit integers.

    A-Z are lower-cased first, so that fewer words differ, but not in texts with combining accents:
    there an accent may make one character of a capital letter that it does not of a small one.

    Subclasses encode one piece of text in ``encode_piece``. ``special`` lists strings that are
    tokens wherever they stand, with their ids; they match before anything is lower-cased.
    """

    # Words in each of two generations: those seen lately, and those seen before that.
    max_words = 150_000

    def __init__(self, special: dict[str, int]):
        super().__init__()
        self.older: dict[bytes, bytes] = {}
        self.special = {text: self.pack(i) for text, i in special.items()}
        longest_first = sorted(map(re.escape, special), key=len, reverse=True)
        self.split_special = re.compile(f"({'|'.join(longest_first)})").split if special else None

    def encode_piece(self, piece: str) -> Iterable[int]:
        raise NotImplementedError

    @staticmethod
    def pack(*ids: int) -> bytes:
        return _FORMATS[len(ids)].pack(*ids) if len(ids) < len(_FORMATS) else struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: bytes) -> bytes:
        if (ids := self.older.get(word)) is not None:
            self[word] = ids
            return ids
        core = word.rstrip(_SYMBOLS)
        if core != word and core and _ends_in_letter(core):
            # Punctuation and other symbols after a letter always start a new token.
            ids = self[core] + self[word[len(core) :]]
        else:
            ids = self.pack(*self.encode_piece(word.decode()))
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        if len(self) > self.max_words:
            self.older = dict(self)
            self.clear()
        if self.split_special is None or not any(s in text for s in self.special):
            return self._encode_words(text)
        parts = self.split_special(text)
        return b"".join(self.special[p] if i % 2 else self._encode_words(p) for i, p in enumerate(parts))

    def _encode_words(self, text: str) -> bytes:
        data = text.encode()
        # These bytes start the characters U+0300 to U+037F and no others.
        if b"\xcc" in data or b"\xcd" in data:
            return b"".join(self[word.lower() if word.isascii() else word] for word in data.split())
        return b"".join(map(self.__getitem__, data.lower().split()))
