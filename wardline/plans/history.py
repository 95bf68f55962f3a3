"""Patient histories: all dated records of a patient in one order, stored for lookup.

Six record tables become one. Positions are running counts over (patient, month) buckets, so
a patient with very many records is spread over tasks. The stored table has a folder per
patient bucket and is sorted by patient inside; a lookup opens one folder and skips all row
groups of other patients.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.clinical import MICROS_PER_DAY
from wardline.operators.prefix import running_aggregate
from wardline.session import table_dir, use_utc
from wardline.sources.raw import read_raw

#: Per table: the columns that give patient, time, encounter, code, description and value.
SOURCES = {
    "encounters": ("PATIENT", "START", "Id", "CODE", "DESCRIPTION", None),
    "conditions": ("PATIENT", "START", "ENCOUNTER", "CODE", "DESCRIPTION", None),
    "medications": ("PATIENT", "START", "ENCOUNTER", "CODE", "DESCRIPTION", None),
    "procedures": ("PATIENT", "START", "ENCOUNTER", "CODE", "DESCRIPTION", None),
    "observations": ("PATIENT", "DATE", "ENCOUNTER", "CODE", "DESCRIPTION", "VALUE"),
    "claims": ("PATIENTID", "SERVICEDATE", "APPOINTMENTID", "DIAGNOSIS1", None, None),
}
ORDER = ["event_time", "source", "encounter_id", "code", "description", "value"]
BUCKETS = 64
#: Records of one patient that are written by one task at most.
ROWS_PER_TASK = 1_000_000


def _records(table: DataFrame, source: str) -> DataFrame:
    patient, time, *texts = SOURCES[source]
    names = ("encounter_id", "code", "description", "value")
    return table.select(
        F.col(patient).cast("string").alias("patient_id"),
        F.col(time).cast("timestamp").alias("event_time"),
        F.lit(source).alias("source"),
        *[(F.col(c) if c else F.lit(None)).cast("string").alias(name) for c, name in zip(texts, names)],
    )


def patient_history(tables: dict[str, DataFrame], bucket_days: int = 30) -> DataFrame:
    """Every row of the given record tables, numbered per patient from 1 by time.

    Rows at one time follow ``ORDER``, text by code point and nulls first. Repeated rows stay
    and get a position each. Records without a patient form one history of their own.
    """
    every = None
    for source, table in tables.items():
        part = _records(table, source)
        every = part if every is None else every.unionByName(part)
    width = F.lit(bucket_days * MICROS_PER_DAY)
    bucketed = every.withColumn("__month", F.floor(F.unix_micros("event_time") / width))
    counted = running_aggregate(bucketed, ["patient_id"], "__month", ORDER, [("position", "sum", F.lit(1))])
    return counted.select("patient_id", F.col("position").cast("bigint").alias("position"), *ORDER)


def patient_bucket(patient_id: Column, buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(patient_id), F.lit(buckets)).cast("int")


def write_history(history: DataFrame, path: str, buckets: int = BUCKETS, rows_per_task: int = ROWS_PER_TASK) -> None:
    """Store a history for lookup by patient, replacing any earlier version."""
    placed = history.withColumn("patient_bucket", patient_bucket(F.col("patient_id"), buckets))
    # A patient's rows beyond ``rows_per_task`` go to further tasks and files.
    part = F.floor(F.col("position") / rows_per_task)
    dealt = placed.repartition("patient_bucket", part)
    dealt = dealt.sortWithinPartitions("patient_bucket", "patient_id", "position")
    dealt.write.mode("overwrite").partitionBy("patient_bucket").parquet(path)


def look_up(spark: SparkSession, path: str, patient_id: str, buckets: int = BUCKETS) -> DataFrame:
    """The stored history of one patient, in order."""
    bucket = spark.range(1).select(patient_bucket(F.lit(patient_id), buckets)).first()[0]
    stored = spark.read.parquet(path).where((F.col("patient_bucket") == bucket) & (F.col("patient_id") == patient_id))
    return stored.drop("patient_bucket").orderBy("position")


def run_patient_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the six record tables into patient histories, store them and return them."""
    use_utc(spark)
    tables = {
        source: read_raw(spark, data_dir, source, [c for c in dict.fromkeys(columns) if c])
        for source, columns in SOURCES.items()
    }
    path = table_dir(spark, "patient-history", data_dir)
    write_history(patient_history(tables), path)
    return spark.read.parquet(path).drop("patient_bucket")


_UNION = "\n    UNION ALL ".join(
    f"SELECT {patient} AS patient_id, CAST({time} AS TIMESTAMP) AS event_time, '{source}' AS source, "
    + ", ".join(f"CAST({c or 'NULL'} AS VARCHAR) AS {name}" for c, name in zip(texts, ORDER[2:]))
    + f" FROM {source}"
    for source, (patient, time, *texts) in SOURCES.items()
)
PATIENT_TIMELINE_SQL = f"""
WITH r AS (
    {_UNION}
)
SELECT patient_id,
       row_number() OVER (PARTITION BY patient_id ORDER BY {', '.join(f'{c} NULLS FIRST' for c in ORDER)}) AS position,
       {', '.join(ORDER)}
FROM r
"""
