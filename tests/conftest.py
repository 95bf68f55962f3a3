"""Shared fixtures: a local Spark session and DuckDB views over the same tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table folders is
read from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as _dt
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

RAW_TABLES = [
    "patients",
    "encounters",
    "conditions",
    "medications",
    "procedures",
    "observations",
    "claims",
    "payers",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="wardline-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("wardline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="wardline-out-")


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    folder = data_dir(scale)
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, _dt.date) and not isinstance(v, _dt.datetime):
        return _dt.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm_value(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def normalized_rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in pdf[columns].astype(object).itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, duck_sql: str, scale: str):
    """Spark result and DuckDB statement give the same multiset of rows."""
    got = spark_df.toPandas()
    want = duck(scale).execute(duck_sql).fetchdf()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g = normalized_rows(got, list(got.columns))
    w = normalized_rows(want, list(want.columns))
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert a == b, (a, b)
