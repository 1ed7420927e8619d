"""A Merkle manifest of a dataset: proofs that documents are unchanged, up to one root digest.

Every document is a leaf. The leaves of each group (a language) stand in the order of
their keys; every run of ``fan_out`` nodes is hashed to a parent until one is left, the
group's subroot. Subroots are combined in the same way to the root of the dataset.

Nodes are kept in aligned blocks. A block holds each of its levels as one string of
hexadecimal digests, so a run of nodes is a substring of known place and width: hashed,
it gives the parent, and what stands on either side of a node are its siblings. The top
nodes of all blocks are the bottom level of the next, much smaller layer. All steps are
Spark SQL expressions, and no group, however large, meets in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.operators.numbering import number_within
from revscope.sources.tables import save_table

FAN_OUT = 2
# Levels of one block; it holds FAN_OUT ** BLOCK_LEVELS nodes of its lowest level.
BLOCK_LEVELS = 7
WIDTH = 64
_PATH = "array<struct<before:string,after:string>>"


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of a row: each value as ``-`` if null, else its length in UTF-8 bytes, a colon and the value."""

    def part(name: str) -> Column:
        value = F.col(f"`{name}`").cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def _nodes(text: Column, first: Column, n: Column) -> Column:
    """``n`` digests from number ``first`` (from 0) of a level's string; fewer where it ends."""
    return F.substr(text, (first * WIDTH + 1).cast("int"), (n * WIDTH).cast("int"))


def _levels(bottom: Column, alone: Column, fan_out: int) -> Column:
    """The levels of a block as strings, from ``bottom`` up; a block that is ``alone`` in its tree ends with one node."""

    def parents(level: Column) -> Column:
        runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (WIDTH * fan_out)).cast("int"))
        return F.array_join(F.transform(runs, lambda run: F.sha2(_nodes(level, run * fan_out, F.lit(fan_out)), 256)), "")

    def climb(levels: Column, _: Column) -> Column:
        top = F.element_at(levels, -1)
        return F.when(alone & (F.length(top) == WIDTH), levels).otherwise(F.array_append(levels, parents(top)))

    return F.aggregate(F.sequence(F.lit(1), F.lit(BLOCK_LEVELS)), F.array(bottom), climb)


def _path(levels: Column, place: Column, fan_out: int) -> Column:
    """What stands before and after a node's line of ancestors in its run, for each level below the top."""

    def segments(level: Column, height: Column) -> Column:
        node = F.floor(place / F.pow(F.lit(fan_out), height))
        within = node % fan_out
        return F.struct(
            _nodes(level, node - within, within).alias("before"), _nodes(level, node + 1, fan_out - 1 - within).alias("after")
        )

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), segments)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings of its path."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _build_trees(nodes: DataFrame, folder: str, fan_out: int) -> tuple[DataFrame, DataFrame]:
    """Blocks of all trees, and each tree's top node.

    ``nodes`` has tree, position (from 0), digest and n, the size of its tree. Blocks have tree, block,
    levels, path (from the block's top node to the top of its tree) and top. Every layer is saved below
    ``folder`` before the next one reads it.
    """
    size = fan_out**BLOCK_LEVELS
    layers = []
    while True:
        block = F.floor(F.col("position") / size).alias("block")
        grouped = nodes.groupBy("tree", block).agg(F.max("n").alias("n"), F.array_sort(F.collect_list(F.struct("position", "digest"))).alias("nodes"))
        bottom = F.array_join(F.transform("nodes", lambda node: node["digest"]), "")
        layer = grouped.select("tree", "block", "n", _levels(bottom, F.col("n") <= size, fan_out).alias("levels"))
        layers.append(save_table(layer, f"{folder}/layer-{len(layers) + 1}"))
        layer = layers[-1]
        nodes = layer.select("tree", F.col("block").alias("position"), F.element_at("levels", -1).alias("digest"), F.ceil(F.col("n") / size).alias("n"))
        if layer.where(F.col("n") > size).isEmpty():
            break
    tops = nodes.select("tree", F.col("digest").alias("top"))
    blocks = layers[-1].join(tops, "tree").withColumn("path", F.array().cast(_PATH))
    for layer in reversed(layers[:-1]):
        above = blocks.select("tree", F.col("block").alias("parent"), F.col("levels").alias("above"), F.col("path").alias("rest"), "top")
        joined = layer.withColumn("parent", F.floor(F.col("block") / size)).join(above, ["tree", "parent"])
        path = F.concat(_path(F.col("above"), F.col("block") % size, fan_out), "rest")
        blocks = joined.select("tree", "block", "levels", path.alias("path"), "top")
    return blocks.select("tree", "block", "levels", "path", "top"), tops


@dataclass
class DatasetManifest:
    """A saved manifest.

    ``leaves`` has a row per document: key, tree, position and leaf. ``blocks`` has the digests above them:
    tree, block, levels, path (the siblings from the block's top node to the root), subroot and root.
    """

    leaves: DataFrame
    blocks: DataFrame
    columns: list[str]
    fan_out: int = FAN_OUT

    @classmethod
    def write(cls, docs: DataFrame, folder: str, columns: Sequence[str], key: str = "doc_id", group: str = "lang", fan_out: int = FAN_OUT) -> DatasetManifest:
        """Build the manifest of ``docs`` over the values of ``columns`` and save it in the new folder ``folder``.

        Groups are ordered by their name, null first, and leaves by key, null first, then by digest, so
        repeated rows and keys have a fixed order too. Empty and null texts are values like others.
        A table without rows gives a manifest without rows.
        """
        rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{group}`").alias("group"), row_digest(columns).alias("leaf"))
        order = [F.col("key").asc_nulls_first(), F.col("leaf")]
        numbered = number_within(rows, ["group"], order, "position", start=0)
        groups = numbered.groupBy("group").agg(F.count("*").alias("n"))
        groups = number_within(groups, [], [F.col("group").asc_nulls_first()], "tree", start=0)
        named = groups.select(F.col("group").alias("name"), "tree", "n")
        leaves = numbered.join(named, F.col("group").eqNullSafe(F.col("name"))).select("key", "tree", "position", "leaf", "n")
        leaves = save_table(leaves, f"{folder}/leaves")

        blocks, subroots = _build_trees(leaves.withColumnRenamed("leaf", "digest"), f"{folder}/groups", fan_out)
        n_trees = groups.select(F.count("*")).scalar()
        top = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("position"), F.col("top").alias("digest"), n_trees.alias("n"))
        top_blocks, _ = _build_trees(top, f"{folder}/subroots", fan_out)
        size = fan_out**BLOCK_LEVELS
        last = top_blocks.select("block", F.col("levels").alias("top_levels"), F.col("path").alias("rest"), F.col("top").alias("root"))
        joined = blocks.withColumnRenamed("top", "subroot").join(last, F.floor(F.col("tree") / size) == last.block).drop(last.block)
        path = F.concat("path", _path(F.col("top_levels"), F.col("tree") % size, fan_out), "rest")
        save_table(joined.select("tree", "block", "levels", path.alias("path"), "subroot", "root"), f"{folder}/blocks")
        return cls.open(docs.sparkSession, folder, columns, fan_out)

    @classmethod
    def open(cls, spark: SparkSession, folder: str, columns: Sequence[str], fan_out: int = FAN_OUT) -> DatasetManifest:
        """A manifest saved earlier."""
        return cls(spark.read.parquet(f"{folder}/leaves").drop("n"), spark.read.parquet(f"{folder}/blocks"), list(columns), fan_out)

    def _with_paths(self, leaves: DataFrame) -> DataFrame:
        size = self.fan_out**BLOCK_LEVELS
        placed = leaves.withColumn("block", F.floor(F.col("position") / size)).join(self.blocks, ["tree", "block"])
        path = F.concat(_path(F.col("levels"), F.col("position") % size, self.fan_out), "path")
        return placed.withColumn("path", path)

    def verify(self, docs: DataFrame, key: str = "doc_id") -> DataFrame:
        """Check a copy of the dataset: one row per document of the manifest.

        Returns key, leaf, subroot, root, path, folded_root and verified. ``folded_root`` is where the copy's
        row leads with the siblings of the manifest; it equals ``root`` only if the row is unchanged. It is
        null, and the document not verified, if the copy has no row with its key. Of different rows that
        share a key the copy answers with one, so at most one of them is verified. Rows without key share one too.
        """
        present = docs.groupBy(F.col(f"`{key}`").alias("copy_key")).agg(F.min(row_digest(self.columns)).alias("copy_leaf"))
        leaves = self.leaves.join(present, F.col("key").eqNullSafe(F.col("copy_key")), "left")
        checked = self._with_paths(leaves).withColumn("folded_root", fold(F.col("copy_leaf"), F.col("path")))
        verified = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified")
        return checked.select("key", "leaf", "subroot", "root", "path", "folded_root", verified)
