"""Session settings the jobs depend on, and where they keep their work.

Jobs that write intermediate or result tables put them under the shared folder
the cluster names in ``spark.checkpoint.dir``: it is visible to every executor
and survives the loss of any one of them.  The folder is read from the
session; only a local session with no folder set gets a fresh one of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Read and print zone-less wall-clock text as UTC.

    The feed's ``Timestamp`` text carries no zone; the cleaned table stores it
    as a UTC instant and every calendar feature is taken in UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def tune_for_jobs(spark: SparkSession) -> None:
    """Runtime settings every job here wants: UTC, adaptive execution,
    and Parquet timestamps whose min/max statistics allow row-group skipping."""
    use_utc(spark)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set, a local session gets a new temporary folder; any
    other session must have it configured.  The context's checkpoint folder
    is pointed at it too, so ``DataFrame.checkpoint`` writes there.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not folder and sc.getCheckpointDir():
        # setCheckpointDir appends a unique child; its parent is the folder.
        folder = sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]
    if not folder:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every "
                "executor can reach before running jobs that keep state"
            )
        folder = tempfile.mkdtemp(prefix="roadwatch-")
        spark.conf.set(CHECKPOINT_DIR_KEY, folder)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under :func:`shared_dir` for one run of ``job``."""
    return f"{shared_dir(spark)}/roadwatch/{job}/{uuid.uuid4().hex}"
