"""Gap-free numbering of rows in a sort order, without funnelling a group into one task.

``row_number()`` over a window partitioned by a group sends the whole group to
one task; for a category holding a third of all products, or for a
vocabulary numbered with no group at all, that task holds most of the data.
:func:`number_within` instead range-partitions the rows on (group, order), so a
large group is spread over many partitions, numbers rows locally inside each
sorted partition, and adds per-partition offsets taken from a small table of
counts (one row per partition and group present in it).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revscope.session import materialize

# monotonically_increasing_id() keeps the row's position within its partition in the low 33 bits.
_LOCAL_INDEX_MASK = (1 << 33) - 1


def number_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    name: str,
    start: int = 1,
) -> DataFrame:
    """Add ``name``: the row's place within its group in ``order``, counting from ``start``.

    ``order`` must make rows unique within a group for the numbering to be
    deterministic. The range-partitioned, locally numbered rows are saved to
    the checkpoint folder before the counts are taken, so a recomputed task
    cannot see different partition boundaries than the rest of the job.
    """
    keys = [F.col(g) for g in group] + list(order)
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    tagged = materialize(
        ranged.withColumn("_part", F.spark_partition_id()).withColumn(
            "_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_INDEX_MASK))
        )
    )
    counts = tagged.groupBy("_part", *group).agg(F.count("*").alias("_n"), F.min("_local").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("_part").alias("_o_part"),
        *[F.col(g).alias(f"_o_{g}") for g in group],
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        "_first",
    )
    condition = reduce(
        lambda acc, g: acc & F.col(g).eqNullSafe(F.col(f"_o_{g}")),
        group,
        F.col("_part") == F.col("_o_part"),
    )
    joined = tagged.join(offsets, condition)
    numbered = joined.withColumn(name, F.col("_offset") + F.col("_local") - F.col("_first") + F.lit(start))
    return numbered.drop("_part", "_local", "_o_part", "_offset", "_first", *[f"_o_{g}" for g in group])
