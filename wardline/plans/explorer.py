"""Data explorer and publication jobs: search, table profile, previews and exports."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions.clinical import MICROS_PER_DAY
from wardline.operators.prefix import running_aggregate
from wardline.operators.search import search_rows
from wardline.schema import EXPLORER_TABLES
from wardline.sources import files
from wardline.sources.raw import load_table, table_exists

log = logging.getLogger(__name__)

PREVIEW_ROWS = 500


def search_preview(df: DataFrame, pattern: str, limit: int = PREVIEW_ROWS, csv_path: str | None = None) -> DataFrame:
    """At most ``limit`` rows matching ``pattern`` (any column, case-insensitive).

    Logs the total number of matching rows; with ``csv_path`` the preview is
    also written there as a CSV download with a header.
    """
    matches = search_rows(df, pattern)
    total = matches.count()
    log.info("%d rows match %r", total, pattern)
    preview = matches.limit(limit)
    if csv_path:
        files.write_csv(preview, csv_path, single_file=True)
    return preview


def table_profile(spark: SparkSession, data_dir: str, tables: Sequence[str] = EXPLORER_TABLES) -> DataFrame:
    """Rows and stored columns of each available table; a missing table gives no row."""
    parts = []
    for name in tables:
        if not table_exists(spark, data_dir, name):
            continue
        df = load_table(spark, data_dir, name)
        parts.append(
            df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
                F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).cast("bigint").alias("columns")
            )
        )
    if not parts:
        return spark.createDataFrame([], "table_name string, rows bigint, columns bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _publication_order(df: DataFrame):
    return [F.col("admit_time").asc_nulls_last(), F.col("encounter_id").asc()]


def preview_rows(dataset: DataFrame, limit: int = PREVIEW_ROWS, csv_path: str | None = None) -> DataFrame:
    """First ``limit`` rows in admission order, numbered from 1.

    Planned as a distributed top-k (each task keeps ``limit`` rows); only the
    kept rows are numbered.
    """
    top = dataset.orderBy(*_publication_order(dataset)).limit(limit)
    numbered = top.select(
        F.row_number().over(Window.orderBy(*_publication_order(top))).cast("int").alias("row_number"), *dataset.columns
    )
    if csv_path:
        files.write_csv(numbered.orderBy("row_number"), csv_path, single_file=True)
    return numbered


def number_rows(dataset: DataFrame, bucket_width_us: int = MICROS_PER_DAY) -> DataFrame:
    """Add ``row_number`` (1..n) in admission order without a single-task window.

    Rows are numbered inside admission-day buckets and offset by the sizes of
    all earlier buckets; null admission times come last.
    """
    ts = F.unix_micros(F.col("admit_time"))
    bucket = F.coalesce(F.floor(ts / F.lit(bucket_width_us)), F.lit(2**62))
    keyed = dataset.withColumn("__all", F.lit(0)).withColumn("__bucket", bucket)
    numbered = running_aggregate(
        keyed,
        keys=["__all"],
        bucket="__bucket",
        order=_publication_order(keyed),
        measures=[("row_number", "sum", F.lit(1))],
    )
    return numbered.select(F.col("row_number").cast("bigint"), *dataset.columns)


def ordered_export(dataset: DataFrame, path: str) -> DataFrame:
    """Write the dataset as CSV in admission order with row numbers, replacing ``path``."""
    numbered = number_rows(dataset)
    files.write_csv(numbered.orderBy("row_number"), path)
    return numbered
