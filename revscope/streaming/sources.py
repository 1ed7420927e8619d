"""Streaming sources: review rows and raw export lines landing as Parquet files.

New files in a landing folder are picked up by Spark's file stream source,
which records in its checkpoint which files each micro-batch read; a
restarted query resumes after the last committed batch and never reads a file
twice. A landing file is read whole within one micro-batch, so a producer that
writes each export file into a single landing file makes every export file
arrive whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from revscope.sources.schema import INGESTED_AT_FIELD, LOADED_REVIEW_SCHEMA

# Rows of the typed review table as they land.
REVIEW_ROW_SCHEMA = T.StructType(list(LOADED_REVIEW_SCHEMA.fields) + [INGESTED_AT_FIELD])

# Raw lines of export files as they land.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def _stream(spark: SparkSession, schema: T.StructType, landing_dir: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def review_row_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Typed review rows landing as Parquet files in ``landing_dir``."""
    return _stream(spark, REVIEW_ROW_SCHEMA, landing_dir, files_per_batch)


def review_line_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw export lines (``file_name, line_no, line``) landing as Parquet files in ``landing_dir``."""
    return _stream(spark, LINE_SCHEMA, landing_dir, files_per_batch)
