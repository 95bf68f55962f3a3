"""Reading raw record tables by column name with declared types."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.schema import RAW_COLUMNS
from wardline.sources.exports import read_export


class MissingColumnError(ValueError):
    """A required column is absent from a raw table."""


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def load_table(spark: SparkSession, data_dir: str, name: str, fmt: str | None = None) -> DataFrame:
    """Open a raw table as stored (all columns, stored types).

    Without ``fmt`` the folder decides: a CSV export is read where no Parquet table exists.
    """
    if fmt is None:
        only_csv = not table_exists(spark, data_dir, name) and table_exists(spark, data_dir, name, "csv")
        fmt = "csv" if only_csv else "parquet"
    path = table_path(data_dir, name, fmt)
    if fmt == "csv":
        return read_export(spark, path)
    return spark.read.format(fmt).load(path)


def select_typed(df: DataFrame, columns: Mapping[str, str], table: str = "table") -> DataFrame:
    """Pick ``columns`` by name and cast each to its declared type.

    Values are not trimmed, re-cased or filled. A missing column raises
    :class:`MissingColumnError` naming it.
    """
    present = set(df.columns)
    for name in columns:
        if name not in present:
            raise MissingColumnError(f"{table}: required column {name!r} is missing")
    return df.select(*[F.col(f"`{name}`").cast(kind).alias(name) for name, kind in columns.items()])


def read_raw(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Mapping[str, str] | Iterable[str] | None = None,
    fmt: str | None = None,
) -> DataFrame:
    """Read raw table ``name`` keeping only ``columns`` (default: those the dataset build needs).

    ``columns`` may be a mapping of name to type, or names looked up in the
    declared raw schema. Only the selected columns reach the file scan.
    """
    declared = RAW_COLUMNS.get(name, {})
    if columns is None:
        wanted = dict(declared)
    elif isinstance(columns, Mapping):
        wanted = dict(columns)
    else:
        wanted = {c: declared.get(c, "string") for c in columns}
    return select_typed(load_table(spark, data_dir, name, fmt), wanted, name)


def read_raw_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str] | None = None, fmt: str | None = None
) -> dict[str, DataFrame]:
    """The raw tables the dataset build reads, typed and pruned."""
    names = list(names) if names is not None else list(RAW_COLUMNS)
    return {name: read_raw(spark, data_dir, name, fmt=fmt) for name in names}


def table_exists(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> bool:
    """True when the table's path exists on the table's file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name, fmt))
    return path.getFileSystem(conf).exists(path)
