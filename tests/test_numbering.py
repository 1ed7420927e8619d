"""Skew-safe numbering agrees with a window row number."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from revscope.operators.numbering import number_within


def test_number_within_matches_row_number_with_a_hot_group(spark):
    # One group holds most rows, as a hot category would.
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 7).cast("string"))).alias("g"),
        (F.col("id") * 7919 % 5003).alias("v"),
        F.col("id"),
    )
    got = number_within(df, ["g"], [F.col("v").desc(), F.col("id").asc()], "n").select("id", "n")
    want = df.select("id", F.row_number().over(Window.partitionBy("g").orderBy(F.col("v").desc(), "id")).alias("n"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_number_within_without_groups_starts_at_zero(spark):
    df = spark.createDataFrame([(t,) for t in ["b", "a", "é", "c", "B"]], "t string")
    got = sorted((r.n, r.t) for r in number_within(df, [], [F.col("t").asc()], "n", start=0).collect())
    assert got == [(0, "B"), (1, "a"), (2, "b"), (3, "c"), (4, "é")]
