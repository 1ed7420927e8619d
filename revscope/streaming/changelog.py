"""Idempotent sinks for streaming results: one folder per micro-batch, and tables that compact themselves.

``foreachBatch`` gives at-least-once delivery: after a failure, the last
batch may be handed to the sink again with the same batch id. Writing each
batch to a folder of its own in overwrite mode makes a replay replace exactly
what the first attempt wrote, so nothing is counted twice.

A :class:`MergedTable` also folds its batches into a snapshot every few batches.
Its current content is the newest snapshot and the few batches since, so neither
reading nor maintaining it costs more as the number of earlier batches grows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch"
# Batches between two snapshots of a merged table.
SNAPSHOT_EVERY = 10


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``<path>/batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")

    return write


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Every batch written under ``path``, with its ``batch`` id (for tables that are only appended to)."""
    return spark.read.parquet(path)


def newest_per_key(key: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """A merge that keeps, per key, the row of the highest batch: the current value of results emitted in update mode."""

    def merge(log: DataFrame) -> DataFrame:
        values = [c for c in log.columns if c not in key]
        newest = log.groupBy(*key).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
        return newest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in values])

    return merge


def sum_per_key(key: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """A merge that adds up all other columns per key."""

    def merge(log: DataFrame) -> DataFrame:
        values = [c for c in log.columns if c not in key and c != BATCH_COLUMN]
        added = log.groupBy(*key).agg(*[F.sum(c).cast("long").alias(c) for c in values], F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
        return added.select(*log.columns)

    return merge


@dataclass
class MergedTable:
    """A table kept as micro-batches and snapshots under ``path``.

    ``merge`` folds rows of any number of batches (with their ``batch`` id) and keeps their
    columns; folding folded rows again must give the same as folding all at once.
    """

    spark: SparkSession
    path: str
    merge: Callable[[DataFrame], DataFrame]
    every: int = SNAPSHOT_EVERY

    def _folder(self, kind: str, batch_id: int) -> str:
        return f"{self.path.rstrip('/')}/{kind}-{batch_id}"

    def _finished(self, folder: str) -> bool:
        # Spark writes this marker last, so a half-written folder is never read.
        marker = self.spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
        return marker.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(marker)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Save a micro-batch, and a new snapshot when one is due. A replay replaces both."""
        batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(self._folder("batch", batch_id))
        if (batch_id + 1) % self.every == 0:
            self.merge(self._rows(batch_id, batch_id - self.every)).write.mode("overwrite").parquet(self._folder("snapshot", batch_id))

    def _rows(self, last: int, newest_snapshot: int) -> DataFrame:
        """Rows of the newest finished snapshot up to ``newest_snapshot``, and of the batches after it up to ``last``."""
        at = newest_snapshot
        while at >= 0 and not self._finished(self._folder("snapshot", at)):
            at -= self.every
        first = max(at, -1)
        folders = [self._folder("snapshot", at)] if at >= 0 else []
        return self.spark.read.parquet(*folders, *[self._folder("batch", i) for i in range(first + 1, last + 1)])

    def current(self, last: int | None = None) -> DataFrame:
        """The merged rows of all batches up to ``last``, by default the last one written."""
        if last is None:
            last = self.last_batch()
        return self.merge(self._rows(last, (last + 1) // self.every * self.every - 1)).drop(BATCH_COLUMN)

    def last_batch(self) -> int:
        """The highest finished batch: found by doubling steps, then halving them."""
        exists = lambda i: self._finished(self._folder("batch", i))
        step = 1
        while exists(step):
            step *= 2
        low, high = step // 2, step
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if exists(middle) else (low, middle)
        return low


def newest_batch(spark: SparkSession, path: str, last: int) -> DataFrame:
    """Rows of one batch only (for results rewritten whole on every batch)."""
    return spark.read.parquet(f"{path.rstrip('/')}/{BATCH_COLUMN}={last}")


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, in as many micro-batches as the source allows, then stop.

    Progress is committed to ``checkpoint``; running again later picks up only
    files that landed since.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_batches(results: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Hand everything available now to ``sink``, batch by batch.

    If nothing has ever landed, the sink gets an empty first batch, so that its tables can be
    read. The first real batch has the same id and replaces it.
    """
    run_available(results.writeStream.outputMode(mode).foreachBatch(sink), checkpoint)
    if not has_run(results.sparkSession, checkpoint):
        sink(results.sparkSession.createDataFrame([], results.schema), 0)


def has_run(spark: SparkSession, checkpoint: str) -> bool:
    """Whether a query with this checkpoint has finished any batch."""
    batches = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/commits/[0-9]*")
    return len(batches.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(batches) or []) > 0
