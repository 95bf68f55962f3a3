"""Structured Streaming jobs: the dataset, its KPIs and child counts kept current.

Sources are folders of Parquet files read in arrival order. Progress (which
files were consumed) and aggregation state live in the query's checkpoint
folder, so a stopped query restarts where it left off; sinks write per
micro-batch in a way that replaying a batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardline.operators.cohort import CHILD_COUNTS, clinical_counts
from wardline.plans.summaries import cohort_summary
from wardline.schema import RAW_COLUMNS
from wardline.session import written
from wardline.sources.raw import select_typed
from wardline.streaming import incremental as inc


def encounter_stream(spark: SparkSession, source_dir: str, schema, max_files: int = 1) -> DataFrame:
    """Raw encounters arriving as Parquet files, typed and pruned to the dataset's columns."""
    raw = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(source_dir)
    return select_typed(raw, RAW_COLUMNS["encounters"], "encounters")


def start_dataset_stream(
    spark: SparkSession,
    source_dir: str,
    schema,
    static: Mapping[str, DataFrame],
    table_path: str,
    store_path: str,
    checkpoint_path: str,
    kpi_path: str | None = None,
    buckets: int = inc.BUCKETS,
    max_files: int = 1,
) -> StreamingQuery:
    """Keep the dataset table (and optionally a one-row KPI table) current.

    Each micro-batch is stored, its patients are recomputed from their full
    history and their buckets rewritten; late rows therefore revise labels and
    prior counts of rows written earlier. The child tables in ``static`` are
    counted once, when the stream starts. With ``kpi_path`` the admissions,
    patients, readmissions and readmission rate of the whole table are
    rewritten after each batch.
    """
    counts = written(clinical_counts({t: static[t] for t in CHILD_COUNTS}), "clinical-counts")
    static = {"patients": static["patients"], "clinical_counts": counts}

    def apply(batch: DataFrame, batch_id: int) -> None:
        inc.merge_encounters(spark, table_path, store_path, batch, static, batch_id, buckets)
        if kpi_path:
            kpis = cohort_summary(inc.read_dataset_table(spark, table_path))
            kpis.coalesce(1).write.mode("overwrite").parquet(kpi_path)

    stream = encounter_stream(spark, source_dir, schema, max_files)
    return stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_path).start()


def start_child_counts_stream(
    spark: SparkSession,
    sources: Mapping[str, tuple[str, object]],
    table_path: str,
    checkpoint_path: str,
    buckets: int = inc.BUCKETS,
    max_files: int = 1,
) -> StreamingQuery:
    """Per-encounter child row counts kept in a table keyed (bucketed) by encounter.

    ``sources`` maps child table name to (folder, schema). The three streams
    are tagged and unioned into one stateful aggregation (state in the
    checkpoint); each micro-batch's updated counts replace the old rows of
    their encounters.
    """
    tagged = None
    for table, (folder, schema) in sources.items():
        s = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(folder)
        s = s.where(F.col("ENCOUNTER").isNotNull()).select(F.col("ENCOUNTER").alias("encounter_id"), F.lit(table).alias("__t"))
        tagged = s if tagged is None else tagged.unionByName(s)
    counts = tagged.groupBy("encounter_id").agg(
        *[F.count_if(F.col("__t") == t).cast("bigint").alias(CHILD_COUNTS[t]) for t in CHILD_COUNTS]
    )

    def apply(updated: DataFrame, batch_id: int) -> None:
        # Read three times below; computing it anew would update the state each time.
        fresh = updated.withColumn(inc.BUCKET_COL, inc.bucket_of("encounter_id", buckets)).persist()
        touched = fresh.select(inc.BUCKET_COL).distinct()
        try:
            current = spark.read.parquet(table_path)
            kept = current.join(touched, inc.BUCKET_COL, "left_semi").join(
                fresh.select(F.col("encounter_id").alias("__e")), F.col("encounter_id") == F.col("__e"), "left_anti"
            )
            merged = kept.select(*fresh.columns).unionByName(fresh)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
                raise
            merged = fresh
        inc._overwrite_partitions(merged.checkpoint(), table_path, [inc.BUCKET_COL])
        fresh.unpersist()

    return counts.writeStream.outputMode("update").foreachBatch(apply).option(
        "checkpointLocation", checkpoint_path
    ).start()


def read_counts_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).drop(inc.BUCKET_COL)
