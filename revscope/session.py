"""Session settings and the shared folder that jobs write their stage tables to.

Jobs that save stages or cut lineage write under the folder named by the
session's ``spark.checkpoint.dir`` (on a cluster this is a shared file system
such as HDFS or an object store). Each run takes a fresh sub-folder, so a job
never overwrites or deletes the output of another run.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the library is tuned for; callers on a cluster size the partition counts.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Keeps batches of long texts small in Python.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    # Saved intermediate tables go once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keeps large streaming state on local disk instead of in the heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "revscope") -> SparkSession:
    """A local session with the recommended settings, for scripts and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only when none is configured.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that setting is
    always used when present. Without it, only a local-mode session gets a fresh
    folder of its own; a cluster session must be configured instead, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running revscope jobs on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="revscope-checkpoints-"))
    return sc.getCheckpointDir()


def share_package(spark: SparkSession) -> None:
    """Let Python tasks on this machine import the package from where the driver runs it.

    Executors on other machines need it installed, or sent along with ``--py-files``.
    """
    home = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    known = spark.sparkContext.environment.get("PYTHONPATH", "")
    if home not in known.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [home, known]))


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/revscope-runs/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Save ``df`` to the reliable checkpoint folder and continue from the saved copy.

    Used where a plan branches on values that must not change if a task is
    recomputed (sampled range boundaries, generated row ids), and to cut long
    lineages. The saved copy survives the loss of executors.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
