"""Column expressions that turn review text into word tokens.

Everything here is a built-in Spark expression (``lower``, ``split``,
``regexp_replace`` and the ``transform`` / ``filter`` array functions), so
tokenizing runs inside the JVM next to the scan, with no Python workers.

The rules, applied to each body:

1. fold case: lower-case, then ``ß`` becomes ``ss`` and final ``ς`` becomes ``σ``;
2. split at runs of white space and punctuation, at ``--`` and at runs of two
   or more periods;
3. trim each piece: leading apostrophes go, and at the end an optional
   contraction suffix (``n't``, ``'s``, ``'m``, ``'d``, ``'ll``, ``'re``,
   ``'ve``) followed by any periods and apostrophes;
4. keep only pieces made entirely of Unicode letters, so ``mp3`` and
   ``well-made`` are dropped whole rather than cut into words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators: runs of these characters, a double hyphen, or two or more periods.
SPLIT_PATTERN = r"""[ \t\n,;:@#$%&?!*()\[\]{}<>"“”‘’«»]+|--|\.{2,}"""

# Leading apostrophes, or a trailing contraction suffix with any trailing periods and apostrophes.
TRIM_PATTERN = r"^'+|(n't|'s|'m|'d|'ll|'re|'ve)?[.']*$"

# The patterns that run over whole texts first rule out most places by a single character, which is several times faster.
_SEPARATORS_PATTERN = rf"(?![a-z])(?:{SPLIT_PATTERN})"

# The same trimming applied to every space-separated piece of a whole text at once.
# It matches only where there is something to trim, so that most words are passed over at once.
_PIECE_TRIM_PATTERN = r"(?=[n'.])(?:(?<=^| )'+|(?:n't|'s|'m|'d|'ll|'re|'ve)[.']*(?= |\z)|[.']+(?= |\z))"

# A whole space-separated piece made of one or more Unicode letters and nothing else.
_LETTER_PIECE_PATTERN = r"(?<![^ ])\p{L}++(?![^ ])"


def fold_case(text: Column) -> Column:
    """Lower-case text with ``ß`` as ``ss`` and ``ς`` as ``σ``, so case never matters."""
    return F.replace(F.replace(F.lower(text), F.lit("ß"), F.lit("ss")), F.lit("ς"), F.lit("σ"))


def tokenize(text: Column) -> Column:
    """The word tokens of ``text`` in order, repeats kept; null or empty text gives ``[]``.

    Runs as three passes of compiled regular expressions over the whole text
    (separators to single spaces, trimming of every piece, extraction of the
    all-letter pieces), with no per-token lambda.
    """
    spaced = F.regexp_replace(fold_case(F.coalesce(text, F.lit(""))), _SEPARATORS_PATTERN, " ")
    trimmed = F.regexp_replace(spaced, _PIECE_TRIM_PATTERN, "")
    return F.regexp_extract_all(trimmed, F.lit(_LETTER_PIECE_PATTERN), 0)
