"""Keeping the labelled dataset current as encounters arrive.

The dataset table is Parquet partitioned by a hash bucket of the patient, so
an update rewrites only the buckets of patients that received encounters
(dynamic partition overwrite). Within those buckets only the affected
patients' rows are recomputed, from their full encounter history; the other
patients' rows are carried over unchanged. Because a late encounter can
change the label of an earlier stay and the prior-year counts of later ones,
recomputing per affected patient is what keeps the table equal to a full
rebuild.

Encounters received so far are kept in a store partitioned by (bucket,
batch). Writing a batch replaces exactly that batch's partitions, so
replaying a batch after a restart changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.plans.dataset import readmission_dataset
from wardline.schema import DATASET_COLUMNS, RAW_COLUMNS
from wardline.session import shared_dir, written

BUCKETS = 64
BUCKET_COL = "patient_bucket"
BATCH_COL = "batch_id"


def bucket_of(col: str, buckets: int = BUCKETS) -> F.Column:
    """A stable hash bucket of a key column."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def _overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace the partitions of the table at ``path`` that ``df`` has rows for.

    Rows of a partition are brought together first. Otherwise every task would add a small
    file to every partition, and each later update would have to read them all.
    """
    conf = df.sparkSession.conf
    # A stream's session plans without adaptive execution, which would ignore the hint.
    wanted = {"spark.sql.sources.partitionOverwriteMode": "dynamic", "spark.sql.adaptive.enabled": "true"}
    previous = {key: conf.get(key) for key in wanted}
    for key, value in wanted.items():
        conf.set(key, value)
    try:
        df.hint("rebalance", *partition_cols).write.mode("overwrite").partitionBy(*partition_cols).parquet(path)
    finally:
        for key, value in previous.items():
            conf.set(key, value)


def store_encounters(batch: DataFrame, store_path: str, batch_id: int, buckets: int = BUCKETS) -> None:
    """Add a batch of raw encounters to the store (idempotent per ``batch_id``)."""
    cols = list(RAW_COLUMNS["encounters"])
    rows = batch.select(*cols).withColumn(BUCKET_COL, bucket_of("PATIENT", buckets)).withColumn(
        BATCH_COL, F.lit(batch_id).cast("long")
    )
    _overwrite_partitions(rows, store_path, [BUCKET_COL, BATCH_COL])


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.parquet(store_path)


def write_dataset_table(dataset: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Write a whole dataset as the bucketed table (replacing every bucket present)."""
    _overwrite_partitions(dataset.withColumn(BUCKET_COL, bucket_of("patient_id", buckets)), path, [BUCKET_COL])


def read_dataset_table(spark: SparkSession, path: str) -> DataFrame:
    """The dataset table without its bucket column."""
    return spark.read.parquet(path).select(*[name for name, _ in DATASET_COLUMNS])


def upsert_patients(
    spark: SparkSession,
    table_path: str,
    encounters: DataFrame,
    static: Mapping[str, DataFrame],
    affected: DataFrame,
    buckets: int = BUCKETS,
) -> None:
    """Recompute the dataset rows of ``affected`` patients and rewrite their buckets.

    ``encounters`` holds every encounter received so far (typed raw columns);
    ``static`` the patients and child tables (or their counts); ``affected`` a ``patient_id``
    column. Rows of other patients in the same buckets are kept as they are.
    """
    shared_dir(spark)
    patients = written(affected.select(F.col("patient_id").alias("__p")).distinct(), "affected-patients")
    history = encounters.join(patients, encounters["PATIENT"] == patients["__p"], "left_semi")
    tables = dict(static)
    tables["encounters"] = history
    fresh = readmission_dataset(tables).withColumn(BUCKET_COL, bucket_of("patient_id", buckets))
    touched = patients.select(bucket_of("__p", buckets).alias(BUCKET_COL)).distinct()
    try:
        current = spark.read.parquet(table_path)
        kept = current.join(touched, BUCKET_COL, "left_semi").join(
            patients, current["patient_id"] == patients["__p"], "left_anti"
        )
        merged = kept.select(*fresh.columns).unionByName(fresh)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        # First write: the table does not exist yet.
        merged = fresh
    # Materialise before overwriting the partitions it was read from.
    _overwrite_partitions(merged.checkpoint(), table_path, [BUCKET_COL])


def merge_encounters(
    spark: SparkSession,
    table_path: str,
    store_path: str,
    new_batch: DataFrame,
    static: Mapping[str, DataFrame],
    batch_id: int,
    buckets: int = BUCKETS,
) -> None:
    """Upsert a batch of raw encounters into the dataset table.

    Stores the batch, then recomputes its patients from their full history. An encounter
    that was delivered before, also for another patient, counts in its newest version only.
    Running the same batch again leaves the table unchanged.
    """
    store_encounters(new_batch, store_path, batch_id, buckets)
    store = read_store(spark, store_path)
    # Few encounters come again, so that only their ids have to meet the store's rows.
    newest = store.groupBy("Id").agg(F.min(BATCH_COL).alias("__oldest"), F.max(BATCH_COL).alias("__newest"))
    newest = written(newest.where("__oldest < __newest").drop("__oldest"), "repeated-encounters")
    history = store.join(newest, "Id", "left").where(F.col("__newest").isNull() | (F.col(BATCH_COL) == F.col("__newest")))
    history = history.drop(BUCKET_COL, BATCH_COL, "__newest")
    batch = store.where(F.col(BATCH_COL) == batch_id)
    again = newest.join(batch, "Id", "left_semi")
    before = store.join(again, "Id", "left_semi").select("PATIENT")
    affected = batch.select("PATIENT").union(before).withColumnRenamed("PATIENT", "patient_id")
    upsert_patients(spark, table_path, history, static, affected, buckets)
