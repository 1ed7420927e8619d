"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

1. Each document becomes a set of word shingles. Documents with equal sets count
   as one from here on, so exact copies cost nothing further.
2. ``BANDS * ROWS`` hash minima are taken per set. Sets that agree in all minima
   of a band meet in a bucket; two sets at the threshold of 0.8 miss each other
   in every band with a probability of 3e-6.
3. Of each minimum only ``BITS`` low bits are kept, packed. Counting equal bits and
   correcting for chance agreement estimates the similarity within buckets; pairs
   more than five standard errors below the threshold are dropped.
4. Surviving pairs form clusters, within which all similarities are computed exactly.

Buckets and clusters beyond a fixed size are split into blocks. What is near the group's
first member is linked through it; only the rest is compared with all blocks. Only a
spanning set of links leaves a task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.operators.components import connected_components
from revscope.llm.word_hashes import SPACED_LOWER, mix, ngrams, pieces, split_words
from revscope.session import materialize

SHINGLE_WORDS = 5
BANDS, ROWS, BITS = 32, 5, 4
MIN_PERCENT = 80
# Five standard errors of the estimate from 160 minima below the threshold.
MIN_ESTIMATE = 0.63
# Members of a bucket, and bytes of text of a cluster, that one task compares at once.
BUCKET_BLOCK, CLUSTER_BLOCK_BYTES, CLUSTER_BLOCK_DOCS = 2048, 8 << 20, 1024
# Bitmaps of 4 KB, with 32,768 bits each, that mark the documents whose texts have to move.
ID_BITMAPS = 512
_SIGNATURE = "doc_id bigint, n_shingles bigint, digest_1 bigint, digest_2 bigint, bands array<bigint>, bits binary"
_SEEDS = mix(np.arange(1, 2 * BANDS * ROWS + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def shingle_sets(text: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and where each text's set starts.

    A text of fewer than ``n`` words, but not none, has its whole sequence as only shingle.
    """
    words = split_words(text, SPACED_LOWER)
    owner, counts = words.owners(), words.counts()
    grams = ngrams(words.hashes, n)
    inside = np.flatnonzero(owner[: len(grams)] == owner[n - 1 :]) if len(grams) else np.zeros(0, np.int64)
    hashes, owners = [grams[inside]], [owner[inside]]
    for short in range(1, n):
        rows = np.flatnonzero(counts == short)
        if len(rows):
            at = words.first[rows][:, None] + np.arange(short)
            hashes.append(ngrams(words.hashes[at].ravel(), short)[::short])
            owners.append(rows)
    hashes, owners = np.concatenate(hashes), np.concatenate(owners)
    order = np.lexsort([hashes, owners])
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[new], np.searchsorted(owners[new], np.arange(len(text) + 1))


def _pack(low_bits: np.ndarray) -> np.ndarray:
    """Low bits of each minimum, packed into 64-bit words per row."""
    per_word = 64 // BITS
    lanes = low_bits.reshape(len(low_bits), -1, per_word) << (np.arange(per_word, dtype=np.uint64) * np.uint64(BITS))
    return np.bitwise_or.reduce(lanes, axis=2)


def estimate(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Similarity of packed signatures: the share of equal lanes, less what chance makes equal."""
    differ = one ^ other
    for shift in (1, 2):
        differ = differ | (differ >> np.uint64(shift))
    lanes = np.uint64(sum(1 << i for i in range(0, 64, BITS)))
    equal = 1 - np.bitwise_count(differ & lanes).sum(axis=-1) / (BANDS * ROWS)
    chance = 2.0**-BITS
    return (equal - chance) / (1 - chance)


def _signer(n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in pieces(batch.column("text")):
                part = batch.slice(low, high - low)
                hashes, first = shingle_sets(part.column("text"), n)
                size = np.diff(first)
                full = np.flatnonzero(size > 0)
                least = np.zeros((len(size), BANDS * ROWS), np.uint64)
                digest = np.zeros((2, len(size)), np.uint64)
                if len(full):
                    for i in range(BANDS * ROWS):
                        least[full, i] = np.minimum.reduceat((hashes ^ _SEEDS[2 * i]) * (_SEEDS[2 * i + 1] | np.uint64(1)), first[full])
                    for i in range(2):
                        digest[i, full] = np.add.reduceat(mix(hashes + _SEEDS[i]), first[full])
                least = mix(least)
                bands = ngrams(least.ravel(), ROWS)[::ROWS].reshape(-1, BANDS) + np.arange(BANDS, dtype=np.uint64)
                bits = _pack(least & np.uint64((1 << BITS) - 1))
                at = np.arange(len(size) + 1, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(size, pa.int64()),
                        *(pa.array(d.view(np.int64)) for d in digest),
                        pa.ListArray.from_arrays(pa.array(at * BANDS), pa.array(bands.ravel().view(np.int64))),
                        pa.array([row.tobytes() for row in bits], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "digest_1", "digest_2", "bands", "bits"],
                )

    return sign


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``n`` nodes reaches over links between ``a`` and ``b``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _near_in_buckets(bucket: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The first row that each row reaches over pairs of its bucket with a high enough estimate."""
    root = rows = np.arange(len(bucket))
    step = 1
    # Each row is compared with the next, then the one after that, as far as its bucket goes.
    while len(rows := rows[: np.searchsorted(rows, len(bucket) - step)]):
        rows = rows[bucket[rows] == bucket[rows + step]]
        apart = rows[root[rows] != root[rows + step]]
        near = apart[estimate(bits[apart], bits[apart + step]) >= MIN_ESTIMATE]
        if len(near):
            root = _roots(len(bucket), np.concatenate([near, np.arange(len(bucket))]), np.concatenate([near + step, root]))
        step += 1
    return root


def _likely_links(table: pa.Table) -> pa.Table:
    """A spanning set of the pairs with a high enough estimate in the buckets of one task."""
    table = table.combine_chunks().sort_by([("bucket", "ascending"), ("doc_id", "ascending")])
    bucket, ids = table["bucket"].to_numpy(), table["doc_id"].to_numpy()
    bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint64).reshape(len(ids), -1)
    _, first, size = np.unique(bucket, return_index=True, return_counts=True)
    small = np.flatnonzero(np.repeat(size, size) <= 32)
    groups = [small, *(np.arange(f, f + n) for f, n in zip(first[size > 32], size[size > 32]))]
    root = np.arange(len(ids))
    for rows in groups:
        root[rows] = rows[_near_in_buckets(bucket[rows], bits[rows])]
    linked = np.flatnonzero(root != np.arange(len(ids)))
    return pa.table({"a": pa.array(ids[linked], pa.int64()), "b": pa.array(ids[root[linked]], pa.int64())})


def _exact_links(n: int, min_percent: int) -> Callable[[pa.Table], pa.Table]:
    def links(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("cluster", "ascending"), ("doc_id", "ascending")])
        cluster, ids = table["cluster"].to_numpy(), table["doc_id"].to_numpy()
        text = table["text"].combine_chunks()
        starts = np.append(np.flatnonzero(np.diff(cluster, prepend=cluster[0] - 1)), len(ids))
        a, b = [], []
        for low, high in zip(starts[:-1], starts[1:]):
            hashes, first = shingle_sets(text.slice(low, high - low), n)
            size = np.diff(first)
            owner = np.repeat(np.arange(high - low), size)
            _, column, seen = np.unique(hashes, return_inverse=True, return_counts=True)
            # Shingles of one document only add to no intersection.
            shared = seen[column] > 1
            _, column = np.unique(column[shared], return_inverse=True)
            owner, common = owner[shared], np.zeros((high - low, high - low))
            order = np.argsort(column, kind="stable")
            owner, column = owner[order], column[order]
            width = max(64, (4 << 20) // (high - low))
            for left in range(0, int(column[-1]) + 1 if len(column) else 0, width):
                part = slice(*np.searchsorted(column, [left, left + width]))
                has = np.zeros((high - low, width), np.float32)
                has[owner[part], column[part] - left] = 1
                common += has @ has.T
            near = np.triu(100 * common >= min_percent * (size[:, None] + size - common), 1)
            root = _roots(high - low, *np.nonzero(near))
            linked = np.flatnonzero(root != np.arange(high - low))
            a.append(ids[low + linked])
            b.append(ids[low + root[linked]])
        return pa.table({"a": pa.array(np.concatenate(a), pa.int64()), "b": pa.array(np.concatenate(b), pa.int64())})

    return links


def _compare(members: DataFrame, group: str, parts: list[str], n_tasks: int, links: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Links between the members of each group and part, several of which share a task."""
    alone = F.xxhash64(group, *parts)
    dealt = members.withColumn(group, alone).withColumn("task", F.pmod(alone, F.lit(n_tasks))).drop("blocks", "first", *parts)
    return dealt.repartition(n_tasks, "task").groupBy("task").applyInArrow(links, "a bigint, b bigint")


def _links_in_groups(members: DataFrame, group: str, n_tasks: int, links: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Links that connect all members of a group that are near each other, in one way or another.

    ``members`` has doc_id, ``group``, ``blocks`` (how many tasks' work the group is) and what ``links`` compares. In
    a group of several blocks, each block is first compared in itself and with the group's first member. What
    that member reaches needs no more comparing with each other; only the rest is compared with all blocks.
    The work so grows with the size of a group of copies, not with its square. Only the members of such
    groups are saved; ``members`` is read once more for them.
    """
    found = _compare(members.where("blocks = 1"), group, [], n_tasks, links)
    large = materialize(members.where("blocks > 1"))
    if large.isEmpty():
        return found
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("doc_id", F.lit(7)), F.col(n))
    large = large.join(large.groupBy(group).agg(F.min("doc_id").alias("first")), group)
    firsts = large.where("doc_id = first").withColumn("block", every("blocks"))
    blocks = large.where("doc_id != first").withColumn("block", own("blocks"))
    near = materialize(_compare(blocks.unionByName(firsts), group, ["block"], n_tasks, links))

    reached = connected_components(near)
    root_of = lambda name: reached.select(F.col("id").alias(name), F.col("component").alias(f"{name}_root"))
    rest = large.join(root_of("doc_id"), "doc_id", "left").join(root_of("first"), "first", "left")
    rest = rest.where("doc_id != first and (doc_id_root is null or first_root is null or doc_id_root != first_root)").drop("doc_id_root", "first_root")
    # Every block of the rest meets every block of its group.
    sizes = large.groupBy(group).agg(F.count("*").alias("n")).join(rest.groupBy(group).agg(F.count("*").alias("n_rest")), group)
    with_rest = lambda df: df.join(sizes, group).withColumn("rest_blocks", F.ceil(F.col("n_rest") * F.col("blocks") / F.col("n"))).drop("n", "n_rest")
    left = with_rest(rest).withColumn("rest_block", own("rest_blocks")).withColumn("block", every("blocks"))
    right = with_rest(large).withColumn("rest_block", every("rest_blocks")).withColumn("block", own("blocks"))
    pairs = left.unionByName(right).drop("rest_blocks")
    return found.unionByName(near).unionByName(_compare(pairs, group, ["rest_block", "block"], n_tasks, links))


def _rough_join(rows: DataFrame, key: str, ids: DataFrame, how: str) -> DataFrame:
    """A semi or anti join of ``rows`` with the column ``key`` of ``ids`` that moves no row, but takes a few others for listed.

    Every task gets bitmaps of the hashed ids, of at most 4 KB * ``ID_BITMAPS`` for any number of ids. An exact
    join of what they find then moves only that, instead of all rows with their texts.
    """
    place = F.pmod(F.xxhash64(key), F.lit(ID_BITMAPS * 32768)) + 1
    bitmap, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    # Ids move before they are marked, as each task would else send every bitmap.
    marked = ids.select(bitmap.alias("_bitmap"), bit.alias("_bit")).repartition("_bitmap")
    marked = marked.groupBy("_bitmap").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(marked), (bitmap == F.col("_bitmap")) & (F.getbit(byte, (bit % 8).cast("int")) == 1), how)


def near_duplicate_components(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """For each document its shingle count and the smallest document id that near-duplicate links reach.

    Two documents are linked if 100 * common shingles >= ``min_percent`` * all their shingles.
    Words are what stands between ASCII white space, with A-Z lower-cased. Returns doc_id,
    n_shingles and component_id. Null, empty and blank texts have no shingles and no links.
    Rows without id are left out; rows with the same id are one document, linked to
    whatever one of its texts is linked to.
    ``min_percent`` may be 80 or more, which the number of bands is chosen for.
    """
    docs = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")).where("doc_id is not null")
    signed = materialize(docs.mapInArrow(_signer(shingle_words), _SIGNATURE))
    digest = ["digest_1", "digest_2", "n_shingles"]
    classes = signed.where("n_shingles > 0").groupBy(*digest).agg(F.min("doc_id").alias("first_id"))
    sets = signed.join(classes, digest).select("doc_id", "first_id", "bands", "bits")
    firsts = sets.where("doc_id = first_id").dropDuplicates(["doc_id", "bits"])

    buckets = firsts.select("doc_id", F.explode("bands").alias("bucket"))
    sizes = buckets.groupBy("bucket").count().where("count > 1")
    members = buckets.join(sizes, "bucket").join(firsts.select("doc_id", "bits"), "doc_id")
    n_tasks = max(32, signed.count() // 4096)
    members = members.withColumn("blocks", F.ceil(F.col("count") / BUCKET_BLOCK)).drop("count")
    likely = _links_in_groups(materialize(members), "bucket", n_tasks, _likely_links)
    clusters = connected_components(likely).select(F.col("id").alias("doc_id"), F.col("component").alias("cluster"))

    # Clusters are measured by the lengths of their texts, so that each text moves to its cluster only once.
    docs = _rough_join(docs, "doc_id", clusters, "left_semi")
    lengths = docs.select("doc_id", F.octet_length("text").alias("bytes"), F.xxhash64("text").alias("hash")).join(clusters, "doc_id").distinct()
    load = lengths.groupBy("cluster").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"))
    blocks = F.ceil(F.greatest(F.col("n") / CLUSTER_BLOCK_DOCS, F.col("bytes") / CLUSTER_BLOCK_BYTES)).alias("blocks")
    placed = materialize(clusters.join(load.select("cluster", blocks), "cluster"))
    members = docs.join(placed, "doc_id").distinct()
    exact = _links_in_groups(members, "cluster", n_tasks, _exact_links(shingle_words, min_percent))

    copies = sets.where("doc_id != first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    components = connected_components(exact.unionByName(copies))
    out = signed.join(components, signed.doc_id == components.id, "left")
    return out.select(signed.doc_id, "n_shingles", F.coalesce("component", signed.doc_id).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The row with the smallest id of each group of near duplicates, with all its columns.

    Every row is compared for itself, also if it repeats an id or has none, so different texts under
    one id all stay. Rows without id come after all others. Rows without words are linked with nothing,
    and one of them stays for each id, and all without id.
    """
    # Numbers are saved, as a repeated task could deal them differently. Texts stay where they are.
    rows = materialize(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.monotonically_increasing_id().alias("_row")))
    row_id, row_text = F.col("doc").getField(key), F.col("doc").getField(text)
    found = near_duplicate_components(rows.select("_row", row_text.alias("text")), "_row").withColumnRenamed("doc_id", "_row")
    found = found.join(rows.select("_row", row_id.alias("id"), F.xxhash64(row_text).alias("hash")), "_row").where("n_shingles > 0 or id is not null")
    group = F.when(F.col("n_shingles") > 0, F.col("component_id")), F.when(F.col("n_shingles") == 0, F.col("id"))
    first = found.groupBy(*group).agg(F.min(F.struct(F.col("id").isNull(), "id", "hash", "_row"))["_row"].alias("_row"))
    dropped = materialize(found.select("_row").join(first, "_row", "left_anti"))
    # Most rows are surely kept and stay where they are; only the others are looked up.
    kept = _rough_join(rows, "_row", dropped, "left_anti")
    spared = _rough_join(rows, "_row", dropped, "left_semi").join(dropped, "_row", "left_anti")
    return kept.unionByName(spared).select("doc.*")
