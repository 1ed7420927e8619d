"""Token-id shards on shared storage, with keyed access by a minimal perfect hash.

A shard is a headerless file of little-endian unsigned integers, 16 bits wide if
the vocabulary fits and else 32: the ids of its documents one after another, each
ended by the end id, in ascending order of key. Shards follow each other in the
order of their keys as well.

An index maps each key to its shard, position and number of ids. Its keys are dealt
by hash into parts of bounded size, each with a minimal perfect hash that leads to
a slot with the key's fingerprint and place.

Each attempt of a writing task makes a file of its own. Only files named in the
saved entries of successful tasks belong to the data set, so lost executors and
repeated tasks leave no wrong data, at most unused files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revscope.llm.perfect_hash import PerfectHash, fingerprints
from revscope.llm.word_cache import WordCache

SHARD_TEXT_BYTES = 16 << 20
INDEX_PART_KEYS = 1 << 18
# a-z and the accented ones up to U+00FF.
_SMALL_LETTERS = "".join(c for c in map(chr, range(97, 256)) if c.islower() and c.isalpha() and c not in "ªµº")
_ENTRY = "doc_id bigint, file string, at bigint, n_tokens bigint"
_INDEX = "part bigint, sizes binary, words binary, fingerprints binary, files array<string>, file binary, at binary, n_tokens binary"


class LibraryEncoder(WordCache):
    """Encodes with the ``tokenizers`` library, new words only."""

    max_words = 300_000

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        super().__init__({t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()})
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        # How the model reads each small letter. Words of these alone are whole and normalized, so they go straight to the model.
        self.model = self.tokenizer.model
        self.letters = {ord(c): "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(c)) for c in _SMALL_LETTERS}

    def encode_piece(self, piece: str) -> Iterable[int]:
        if not piece.strip(_SMALL_LETTERS):
            return [token.id for token in self.model.tokenize(piece if piece.isascii() else piece.translate(self.letters))]
        return self.tokenizer.encode(piece, add_special_tokens=False).ids


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> LibraryEncoder:
    """One encoder per Python worker, kept with its known words from task to task."""
    return LibraryEncoder(tokenizer_json)


def open_folder(uri: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system and path of a folder given as a path or URI, as tasks open it."""
    if uri.startswith("file:"):
        return pa.fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    if uri.startswith("/"):
        return pa.fs.LocalFileSystem(), uri
    return pa.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _writer(vocabulary, folder: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value)
        kind, end = f"<u{encoder.width}", np.array([end_id], "<u4").tobytes()
        name, at, out = f"{uuid.uuid4().hex}.ids", 0, None
        for batch in batches:
            if out is None:
                files, path = open_folder(folder)
                files.create_dir(path, recursive=True)
                out = files.open_output_stream(f"{path}/{name}")
            counts = []
            for text in batch.column("text"):
                ids = np.frombuffer(encoder.encode(text.as_py() or "") + end, "<u4")
                out.write(ids.astype(kind).tobytes())
                counts.append(len(ids))
            before = np.cumsum([0, *counts])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([name] * len(counts)), pa.array(before[:-1] + at), pa.array(counts, pa.int64())],
                ["doc_id", "file", "at", "n_tokens"],
            )
            at += int(before[-1])
        if out is not None:
            out.close()

    return write


def _build_part(table: pa.Table) -> pa.Table:
    keys = table["doc_id"].to_numpy().view(np.uint64)
    index = PerfectHash.build(keys)
    order = np.argsort(index.slots(keys))
    files = table["file"].combine_chunks().dictionary_encode()
    columns = {"file": files.indices.to_numpy().astype("<i4"), "at": table["at"].to_numpy(), "n_tokens": table["n_tokens"].to_numpy()}
    row = {"part": table["part"][0].as_py(), "sizes": index.sizes.tobytes(), "words": index.words.tobytes()}
    row |= {"fingerprints": fingerprints(keys)[order].tobytes(), "files": files.dictionary.to_pylist()}
    row |= {name: values[order].tobytes() for name, values in columns.items()}
    kinds = [pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.string()), pa.binary(), pa.binary(), pa.binary()]
    return pa.table({f: pa.array([row[f]], kind) for f, kind in zip(row, kinds)})


def _look_up(keys: pa.Table, index: pa.Table) -> pa.Table:
    ids = keys["doc_id"].to_numpy() if keys.num_rows else np.zeros(0, np.int64)
    if not index.num_rows or not len(ids):
        return pa.table({"doc_id": pa.array([], pa.int64()), "file": pa.array([], pa.string()), "at": pa.array([], pa.int64()), "n_tokens": pa.array([], pa.int64())})
    row = index.to_pylist()[0]
    column = lambda name, kind: np.frombuffer(row[name], kind)
    found = PerfectHash(column("words", "<u8"), column("sizes", "<i8")).slots(ids.view(np.uint64))
    known = (found >= 0) & (column("fingerprints", "<u4")[found] == fingerprints(ids.view(np.uint64)))
    slot = found[known]
    files = pa.DictionaryArray.from_arrays(pa.array(column("file", "<i4")[slot]), pa.array(row["files"], pa.string())).cast(pa.string())
    return pa.table({"doc_id": pa.array(ids[known]), "file": files, "at": pa.array(column("at", "<i8")[slot]), "n_tokens": pa.array(column("n_tokens", "<i8")[slot])})


class TokenFiles:
    """A written data set: ``folder`` holds the shards below ``shards``, and the tables ``entries`` and ``index``."""

    def __init__(self, spark: SparkSession, folder: str, width: int):
        self.spark, self.folder, self.width = spark, folder, width

    def _part(self, n_parts: int):
        return F.pmod(F.xxhash64("doc_id"), F.lit(n_parts)).alias("part")

    @classmethod
    def write(cls, docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, key: str = "doc_id", text: str = "text") -> TokenFiles:
        """Encode whole texts and write shards and index to a new folder on storage that all executors share.

        Null and empty texts have only the end id. Rows without key cannot be looked up and are
        left out. Rows with the same key stand next to each other and are one entry together.
        """
        spark = docs.sparkSession
        docs = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
        n_shards = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_TEXT_BYTES
        shards = docs.repartitionByRange(int(n_shards), "doc_id").sortWithinPartitions("doc_id")
        write = _writer(spark.sparkContext.broadcast(tokenizer_json), f"{folder}/shards", end_id)
        shards.mapInArrow(write, _ENTRY).write.parquet(f"{folder}/entries")
        data = cls(spark, folder, LibraryEncoder(tokenizer_json).width)
        entries = spark.read.schema(_ENTRY).parquet(f"{folder}/entries")
        entries = entries.groupBy("doc_id").agg(F.min("file").alias("file"), F.min("at").alias("at"), F.sum("n_tokens").alias("n_tokens"))
        part = data._part(1 + entries.count() // INDEX_PART_KEYS)
        entries.withColumn("part", part).groupBy("part").applyInArrow(_build_part, _INDEX).write.parquet(f"{folder}/index")
        return data

    def places(self, keys: DataFrame) -> DataFrame:
        """File, position and number of ids of each key in ``keys`` (column doc_id) that the index knows."""
        index = self.spark.read.schema(_INDEX).parquet(f"{self.folder}/index")
        n_parts = max(1, index.count())
        keys = keys.select(self._part(n_parts), "doc_id")
        return keys.groupBy("part").cogroup(index.groupBy("part")).applyInArrow(_look_up, _ENTRY)

    def read(self, keys: DataFrame) -> DataFrame:
        """The ids of each key, read from the shards: doc_id, start, n_tokens and ids (unsigned 32-bit, little-endian).

        ``start`` counts the ids of all documents before it in the whole data set.
        """
        entries = self.spark.read.schema(_ENTRY).parquet(f"{self.folder}/entries")
        # One row per shard: a running total over them is small however large the data are.
        shards = entries.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("total"))
        before = F.sum("total").over(Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1))
        shards = shards.select("file", F.coalesce(before, F.lit(0)).alias("before"))
        folder, width = f"{self.folder}/shards", self.width

        def fetch(table: pa.Table) -> Iterator[pa.RecordBatch]:
            table = table.sort_by("at")
            files, path = open_folder(folder)
            with files.open_input_file(f"{path}/{table['file'][0].as_py()}") as shard:
                for batch in table.to_batches(max_chunksize=512):
                    ids = []
                    for at, n in zip(batch["at"].to_pylist(), batch["n_tokens"].to_pylist()):
                        shard.seek(at * width)
                        ids.append(np.frombuffer(shard.read(n * width), f"<u{width}").astype("<u4").tobytes())
                    yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

        def fetch_all(table: pa.Table) -> pa.Table:
            return pa.Table.from_batches(fetch(table))

        places = self.places(keys).join(shards, "file").select("file", "doc_id", (F.col("before") + F.col("at")).alias("start"), "at", "n_tokens")
        return places.groupBy("file").applyInArrow(fetch_all, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
