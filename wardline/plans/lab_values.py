"""Latest laboratory values known at discharge, as features for each admission.

This is a backward as-of join on patient and lab code. Results and admissions are laid on one
timeline per (patient, code); the latest result is a running maximum along it. So each result
is read once, however many admissions follow it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.clinical import MICROS_PER_DAY, parse_decimal
from wardline.operators.cohort import is_admission
from wardline.operators.prefix import running_aggregate
from wardline.session import use_utc
from wardline.sources.raw import read_raw


def lab_values_at_admission(encounters: DataFrame, observations: DataFrame, bucket_days: int = 30) -> DataFrame:
    """One row per admission and lab code: the patient's latest numeric result before discharge.

    Unreadable values are passed over. Of several results at one time the largest counts.
    Admissions without a discharge or without results have no row.
    """
    results = (
        observations.where(F.col("TYPE") == "numeric")
        .select("PATIENT", "CODE", "DATE", parse_decimal("VALUE").alias("value"))
        .where(F.col("value").isNotNull() & F.col("DATE").isNotNull())
        .groupBy("PATIENT", "CODE", "DATE")
        .agg(F.max("value").alias("value"))
    )
    # One row per admission and code with a result in time: exactly the rows of the answer.
    first = results.groupBy("PATIENT", "CODE").agg(F.min("DATE").alias("first"))
    stays = encounters.where(is_admission() & F.col("STOP").isNotNull()).select("Id", "PATIENT", "STOP")
    asked = stays.join(first, "PATIENT").where(F.col("first") < F.col("STOP"))

    result = F.struct(F.col("DATE").alias("observed_at"), "value")
    # At one instant an admission's point comes first, so that it doesn't see results of that instant.
    points = results.select(
        "PATIENT", "CODE", F.col("DATE").alias("time"), F.lit(1).alias("tie"), result.alias("result"), F.lit(None).cast("string").alias("Id")
    ).unionByName(
        asked.select("PATIENT", "CODE", F.col("STOP").alias("time"), F.lit(0).alias("tie"), F.lit(None).alias("result"), "Id")
    )
    width = F.lit(bucket_days * MICROS_PER_DAY)
    points = points.withColumn("month", F.floor(F.unix_micros("time") / width))
    latest = running_aggregate(points, ["PATIENT", "CODE"], "month", ["time", "tie"], [("latest", "max", "result")])
    return latest.where("tie = 0").select(
        F.col("Id").alias("encounter_id"),
        F.col("PATIENT").alias("patient_id"),
        F.col("CODE").alias("code"),
        "latest.value",
        "latest.observed_at",
    )


def run_lab_values_at_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab values at discharge for every admission of the raw tables."""
    use_utc(spark)
    columns = {"PATIENT": "string", "CODE": "string", "DATE": "timestamp", "VALUE": "string", "TYPE": "string"}
    return lab_values_at_admission(read_raw(spark, data_dir, "encounters"), read_raw(spark, data_dir, "observations", columns))


LAB_VALUES_AT_ADMISSION_SQL = r"""
WITH r AS (
    SELECT PATIENT, CODE, DATE, CAST(trim(VALUE, ' ') AS DOUBLE) AS value
    FROM observations
    WHERE TYPE = 'numeric' AND regexp_full_match(trim(VALUE, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
)
SELECT e.Id AS encounter_id, e.PATIENT AS patient_id, r.CODE AS code,
       arg_max(r.value, (r.DATE, r.value)) AS value, max(r.DATE) AS observed_at
FROM encounters e JOIN r ON r.PATIENT = e.PATIENT AND r.DATE < e.STOP
WHERE e.ENCOUNTERCLASS IN ('inpatient', 'emergency')
GROUP BY e.Id, e.PATIENT, r.CODE
"""
