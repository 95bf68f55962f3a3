"""File sinks and sources: CSV tables, JSON metric records, the scored hold-out
and fitted models.

Writes replace earlier output at the same path (overwrite mode).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# CSV options that keep values intact in a write/read round trip: quoted text
# with doubled quotes, embedded line breaks, timestamps to the microsecond,
# outer spaces, and null told apart from empty text.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header and no index column, replacing ``path``.

    ``single_file`` coalesces to one part; use it only for bounded outputs
    (reports, previews), never for a whole table.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a CSV table by header name with a declared schema (or all text)."""
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is not None:
        df = reader.schema(schema).option("enforceSchema", "false").csv(path)
    else:
        df = reader.option("inferSchema", "false").csv(path)
    return df


def write_json_records(df: DataFrame, path: str) -> None:
    """Write a small table as one JSON array of objects (e.g. model metrics).

    The records are gathered into one value, so use it for bounded tables only.
    """
    array = df.agg(F.to_json(F.collect_list(F.struct(*df.columns))).alias("value"))
    array.coalesce(1).write.mode("overwrite").text(path)


def read_json_records(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a JSON array of records (or JSON lines) back into rows."""
    reader = spark.read.option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def save_holdout(scored: DataFrame, path: str, key: str = "encounter_id") -> None:
    """Save scored hold-out rows (features, label, score) keyed by ``key``, replacing ``path``."""
    scored.repartitionByRange(key).sortWithinPartitions(key).write.mode("overwrite").parquet(path)


def load_holdout(spark: SparkSession, path: str) -> DataFrame:
    """Reload saved hold-out rows; join them to anything else by key, never by position."""
    return spark.read.parquet(path)


SPEC_FOLDER = "feature_spec"


def save_model(model: PipelineModel, path: str, spec=None) -> None:
    """Save a fitted preprocessing-plus-model pipeline, replacing ``path``.

    ``spec`` (a :class:`wardline.plans.features.FeatureSpec`) is stored beside
    the stages so the encoded feature names travel with the model.
    """
    model.write().overwrite().save(path)
    if spec is not None:
        spark = SparkSession.getActiveSession()
        doc = spark.createDataFrame([(spec.to_json(),)], "value string")
        doc.coalesce(1).write.mode("overwrite").text(f"{path}/{SPEC_FOLDER}")


def load_model(path: str) -> PipelineModel:
    """Load a pipeline saved by :func:`save_model`."""
    return PipelineModel.load(path)


def load_spec(spark: SparkSession, path: str):
    """The feature spec saved with a model by :func:`save_model`."""
    from wardline.plans.features import FeatureSpec

    return FeatureSpec.from_json(spark.read.text(f"{path}/{SPEC_FOLDER}").first()[0])
