"""Session settings the jobs rely on.

All calendar logic (hours, years, months) is defined in UTC, so every job pins
the session time zone. Intermediate tables and models that must outlive one
job are written under the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (all calendar fields are UTC)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` or else from the context's checkpoint folder.
    A session on a local master may have neither; it gets a fresh local folder. On a
    cluster a missing folder is an error, because executors share no local disk.
    """
    context = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not path:
        if context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder that the driver and all executors share")
        path = tempfile.mkdtemp(prefix="wardline-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """The folder under the shared folder where job ``name`` keeps its table for the input ``data_dir``.

    It is the same on every run, so that a new version replaces the earlier one.
    """
    return f"{shared_dir(spark)}/{name}-{zlib.crc32(data_dir.rstrip('/').encode()):08x}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return it as read back.

    For a narrow table that several later steps read: its plan runs once, and tasks
    lost later read the files again instead of running it anew.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
