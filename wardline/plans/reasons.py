"""Readmission rates per admit reason, with rare reasons pooled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.plans.dataset import READMISSION_DATASET_SQL, load_dataset
from wardline.schema import KEY, LABEL
from wardline.session import written
from wardline.sources.raw import read_raw

LEAST_ADMISSIONS = 10


def readmission_rate_by_reason(admissions: DataFrame, least: int = LEAST_ADMISSIONS) -> DataFrame:
    """Rates from ``admissions(reason_code, reason, readmitted_30d)``, one row per frequent reason.

    Codes with fewer than ``least`` admissions form the group 'pooled', admissions without a
    code the group 'none'. A code is named by its most frequent text, ties by code point.
    """
    texts = written(
        admissions.groupBy("reason_code", "reason").agg(F.count("*").alias("n"), F.sum(LABEL).alias("readmissions")), "reason-texts"
    )
    # The smallest of (-count, text) is the most frequent text, and the first of equals.
    named = F.when(F.col("reason").isNotNull(), F.struct(-F.col("n"), "reason"))
    codes = texts.groupBy("reason_code").agg(
        F.min(named)["reason"].alias("reason"), F.sum("n").alias("n"), F.sum("readmissions").alias("readmissions")
    )
    group = F.when(F.col("reason_code").isNull(), "none").when(F.col("n") < least, "pooled").otherwise("reason")
    own = lambda c: F.when(F.col("reason_group") == "reason", F.col(c)).alias(c)
    found = codes.withColumn("reason_group", group).select("reason_group", own("reason_code"), own("reason"), "n", "readmissions")
    found = found.groupBy("reason_group", "reason_code", "reason").agg(
        F.sum("n").alias("admissions"), F.sum("readmissions").alias("readmissions")
    )
    return found.withColumn("readmission_rate", F.col("readmissions") / F.col("admissions"))


def run_readmission_rate_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rates per admit reason over the readmission dataset."""
    reasons = read_raw(spark, data_dir, "encounters", {"Id": "string", "REASONCODE": "bigint"})
    reasons = reasons.select(F.col("Id").alias(KEY), F.col("REASONCODE").alias("reason_code"))
    rows = load_dataset(spark, data_dir).select(KEY, F.col("admit_reason").alias("reason"), LABEL)
    return readmission_rate_by_reason(rows.join(reasons, KEY))


READMISSION_RATE_BY_REASON_SQL = f"""
WITH ds AS ({READMISSION_DATASET_SQL}),
a AS (SELECT e.REASONCODE AS code, ds.admit_reason AS reason, ds.readmitted_30d AS y FROM ds JOIN encounters e ON e.Id = ds.encounter_id),
c AS (SELECT code, count(*) AS n FROM a GROUP BY code),
t AS (
    SELECT code, reason, row_number() OVER (PARTITION BY code ORDER BY count(*) DESC, reason) AS k
    FROM a WHERE reason IS NOT NULL GROUP BY code, reason
),
g AS (
    SELECT CASE WHEN a.code IS NULL THEN 'none' WHEN c.n < {LEAST_ADMISSIONS} THEN 'pooled' ELSE 'reason' END AS reason_group, a.code, a.y
    FROM a JOIN c ON c.code IS NOT DISTINCT FROM a.code
)
SELECT reason_group, CASE WHEN reason_group = 'reason' THEN g.code END AS reason_code,
       CASE WHEN reason_group = 'reason' THEN any_value(t.reason) END AS reason,
       CAST(count(*) AS BIGINT) AS admissions, CAST(sum(y) AS BIGINT) AS readmissions, sum(y) / count(*) AS readmission_rate
FROM g LEFT JOIN t ON t.code = g.code AND t.k = 1
GROUP BY reason_group, CASE WHEN reason_group = 'reason' THEN g.code END
"""
