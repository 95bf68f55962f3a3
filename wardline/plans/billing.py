"""Payers and unpaid claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.cohort import is_admission
from wardline.operators.timeline import admission_timeline
from wardline.session import use_utc
from wardline.sources.raw import read_raw


def payer_mix(encounters: DataFrame, payers: DataFrame) -> DataFrame:
    """Encounters, claim cost and readmission rate per payer and encounter class.

    Classes are compared without case and outer spaces, but only exact 'inpatient' and
    'emergency' rows are admissions. A payer that ``payers`` doesn't have keeps its row.
    """
    again = admission_timeline(encounters, is_admission(), with_prior=False).where("readmitted_30d = 1")
    rows = encounters.join(again.select("Id", F.lit(1).alias("again")), "Id", "left")
    found = rows.groupBy(F.col("PAYER").alias("payer_id"), F.lower(F.trim("ENCOUNTERCLASS")).alias("encounter_class")).agg(
        F.count("*").alias("encounters"),
        F.sum("TOTAL_CLAIM_COST").alias("total_claim_cost"),
        F.count_if(is_admission()).alias("admissions"),
        F.count("again").alias("readmissions"),
    )
    names = payers.select(F.col("Id").alias("payer_id"), F.col("NAME").alias("payer_name"))
    return found.join(names, "payer_id", "left").select(
        "payer_id", "payer_name", "encounter_class", "encounters", "total_claim_cost", "admissions", "readmissions",
        F.try_divide("readmissions", "admissions").alias("readmission_rate"),
    )


def outstanding_claims(claims: DataFrame, encounters: DataFrame) -> DataFrame:
    """Claims and outstanding amount per status and month of service.

    ``unknown_share`` is the share of claims whose appointment is no known encounter. These
    claims count in every column.
    """
    known = encounters.select(F.col("Id").alias("APPOINTMENTID"), F.lit(1).alias("known")).distinct()
    rows = claims.join(known, "APPOINTMENTID", "left")
    found = rows.groupBy(F.col("STATUS1").alias("status"), F.date_format("SERVICEDATE", "yyyy-MM").alias("service_month")).agg(
        F.count("*").alias("claims"),
        F.sum("OUTSTANDING1").alias("outstanding"),
        F.count_if(F.col("known").isNull()).alias("unknown_appointments"),
    )
    return found.withColumn("unknown_share", F.col("unknown_appointments") / F.col("claims"))


def run_payer_mix_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payer mix over all raw encounters."""
    use_utc(spark)
    columns = {"Id": "string", "PATIENT": "string", "START": "timestamp", "STOP": "timestamp"}
    columns |= {"PAYER": "string", "ENCOUNTERCLASS": "string", "TOTAL_CLAIM_COST": "double"}
    return payer_mix(read_raw(spark, data_dir, "encounters", columns), read_raw(spark, data_dir, "payers", ["Id", "NAME"]))


def run_outstanding_claims_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpaid balances over the claims table."""
    use_utc(spark)
    columns = {"APPOINTMENTID": "string", "STATUS1": "string", "SERVICEDATE": "timestamp", "OUTSTANDING1": "double"}
    return outstanding_claims(read_raw(spark, data_dir, "claims", columns), read_raw(spark, data_dir, "encounters", ["Id"]))


PAYER_MIX_SQL = """
WITH e AS (SELECT *, coalesce(ENCOUNTERCLASS IN ('inpatient', 'emergency'), FALSE) AS adm FROM encounters),
r AS (
    SELECT e.*, e.adm AND EXISTS (SELECT 1 FROM e b WHERE b.adm AND b.PATIENT = e.PATIENT AND b.START > e.STOP
                                  AND b.START <= e.STOP + INTERVAL 30 DAY) AS again
    FROM e
)
SELECT r.PAYER AS payer_id, any_value(p.NAME) AS payer_name, lower(trim(ENCOUNTERCLASS, ' ')) AS encounter_class,
       CAST(count(*) AS BIGINT) AS encounters, sum(TOTAL_CLAIM_COST) AS total_claim_cost,
       CAST(count(*) FILTER (WHERE adm) AS BIGINT) AS admissions, CAST(count(*) FILTER (WHERE again) AS BIGINT) AS readmissions,
       CASE WHEN count(*) FILTER (WHERE adm) > 0 THEN count(*) FILTER (WHERE again) / count(*) FILTER (WHERE adm) END AS readmission_rate
FROM r LEFT JOIN payers p ON p.Id = r.PAYER
GROUP BY r.PAYER, lower(trim(ENCOUNTERCLASS, ' '))
"""

OUTSTANDING_CLAIMS_SQL = """
WITH c AS (SELECT *, coalesce(APPOINTMENTID IN (SELECT Id FROM encounters WHERE Id IS NOT NULL), FALSE) AS known FROM claims)
SELECT STATUS1 AS status, strftime(SERVICEDATE, '%Y-%m') AS service_month, CAST(count(*) AS BIGINT) AS claims,
       sum(OUTSTANDING1) AS outstanding, CAST(count(*) FILTER (WHERE NOT known) AS BIGINT) AS unknown_appointments,
       count(*) FILTER (WHERE NOT known) / count(*) AS unknown_share
FROM c GROUP BY STATUS1, strftime(SERVICEDATE, '%Y-%m')
"""
