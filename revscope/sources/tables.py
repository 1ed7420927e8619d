"""Reading the input tables of a data folder and saving result tables.

A data folder holds one Parquet table per name (``reviews.parquet``,
``review_lines.parquet``, ``stop_words.parquet``, ``lemma_lexicon.parquet``).
Reads go through Spark's Parquet source, so filters and column selections of
the jobs reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def write_mode(overwrite: bool) -> str:
    """Writers refuse to replace existing output unless asked to."""
    return "overwrite" if overwrite else "errorifexists"


def write_single_csv(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write a small result as one CSV part file with a header row.

    ``repartition(1)`` adds a final shuffle of the (small) result instead of
    pulling the upstream stages into one task as ``coalesce(1)`` would.
    """
    df.repartition(1).write.mode(write_mode(overwrite)).option("header", "true").csv(path)


def save_table(df: DataFrame, path: str, overwrite: bool = False, partition_by: list[str] | None = None) -> DataFrame:
    """Save ``df`` as a Parquet table and continue from the saved copy."""
    writer = df.write.mode(write_mode(overwrite))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
