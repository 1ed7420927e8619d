"""Recognising licence texts by the digest of their canonical form.

Texts that differ only in case, punctuation, spacing, title, copyright lines or
accepted spellings have the same canonical form and so the same digest, which is joined to
the digests of known texts. The whole document is compared, for licence files, and
each of its lines, for notices within other text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.llm.licence_texts import KNOWN_TEXTS

# Spellings that licence guidelines treat as equal, after punctuation has become spaces.
SPELLINGS = [
    (b"licence", b"license"),
    (b"sub license", b"sublicense"),
    (b"acknowledgement", b"acknowledgment"),
    (b"copyright owner", b"copyright holder"),
    (b"non infringement", b"noninfringement"),
    (b"non commercial", b"noncommercial"),
    (b"per cent", b"percent"),
    (b"whilst", b"while"),
    (b"https", b"http"),
]
# A line that names a holder or year of copyright.
_COPYRIGHT_LINE = re.compile(r"^[^a-z\n]*(copyright|\(c\)|©)[^\n]*(\d{4}|<year>|\(c\)|©)[^\n]*$", re.MULTILINE)
# Titles that copies of short licences have or not, after punctuation has become spaces.
_TITLE = re.compile(rb"(the )?(mit|isc|(new |modified |revised |simplified )?(\d clause )?bsd( \d clause)?( new or revised| new| revised| modified| simplified)?) licen[cs]e( mit| isc| iscl| expat| x11)?")
_RESERVED = b"all rights reserved"
_TYPOGRAPHIC = "“”‘’«»–—…•·"
_SPACES = bytes(b if b >= 128 or chr(b).isalnum() or b == 10 else 32 for b in range(256))


def _one_spelling(text: bytes) -> bytes:
    for written, spelling in SPELLINGS:
        text = text.replace(written, spelling)
    return text


def canonical(text: str) -> tuple[bytes, list[bytes]]:
    """The canonical form of a whole text, and of each of its lines that is not empty.

    Lower case, single spaces for punctuation and line breaks, no copyright lines, one spelling.
    The whole text is without title and lines that only reserve all rights.
    """
    text = text.lower().replace("&", " and ")
    if "copyright" in text or "(c)" in text or "©" in text:
        text = _COPYRIGHT_LINE.sub("", text)
    for sign in _TYPOGRAPHIC:
        text = text.replace(sign, " ")
    lines = [line for raw in text.encode().translate(_SPACES).split(b"\n") if (line := b" ".join(raw.split()))]
    body = [line for line in lines if line != _RESERVED]
    if body and _TITLE.fullmatch(body[0]):
        del body[0]
    return _one_spelling(b" ".join(body)), _one_spelling(b"\n".join(lines)).split(b"\n")


def digests(text: str) -> set[bytes]:
    """Digests of the whole text and of each of its lines."""
    whole, lines = canonical(text)
    return {sha256(unit).digest() for unit in {whole, *lines} if unit}


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, 512):
            part = batch.slice(low, 512)
            found = [list(digests(text.as_py() or "")) for text in part.column("text")]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.list_(pa.binary()))], ["doc_id", "digests"])


def scan_licences(docs: DataFrame, known: list[tuple[str, str]] = KNOWN_TEXTS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and ``licences``, the sorted ids of all known licence texts found in each document.

    Documents without licence, and null or empty texts, have an empty array. Rows with the same
    id count as one document; rows without id are left out.
    """
    # One digest for each whole known text: the table is as small as the list it comes from.
    table = docs.sparkSession.createDataFrame([(licence, sha256(canonical(t)[0]).digest()) for licence, t in known], "licence string, digest binary")
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    schema = rows.select("doc_id", F.lit(None).cast("array<binary>").alias("digests")).schema
    found = rows.mapInArrow(_digest_batches, schema).select("doc_id", F.explode("digests").alias("digest")).join(F.broadcast(table.distinct()), "digest")
    licences = found.groupBy("doc_id").agg(F.array_sort(F.collect_set("licence")).alias("licences"))
    none = F.array().cast("array<string>")
    return rows.select("doc_id").distinct().join(licences, "doc_id", "left").select("doc_id", F.coalesce("licences", none).alias("licences"))
