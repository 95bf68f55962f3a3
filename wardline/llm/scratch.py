"""Intermediate tables in the cluster's shared folder.

A written table cuts the lineage: if an executor is lost later, its tasks read the
files again and nothing upstream is recomputed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wardline.session import shared_dir


class Scratch:
    """Tables written by one run of an operator, removable as soon as they are used up."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
        self.count = 0

    def table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once and return it as read back from the shared folder."""
        path = f"{self.root}/{self.count}"
        self.count += 1
        df.write.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        out.scratch_path = path
        return out

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that this run wrote and no longer reads."""
        for table in tables:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(table.scratch_path)
            path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
