"""The labelled 30-day readmission dataset: one feature row per admission.

Plan, as one lazy DataFrame:

1. timeline pass (:mod:`wardline.operators.timeline`) over ids, times and class of all
   encounters: prior-year encounters and the 30-day label, skew-safe, by encounter id;
2. scan of the admissions' own columns, joined to step 1 by encounter id;
3. per-encounter child counts, one shuffle over the three child tables,
   left-joined on encounter id;
4. inner join to patients for demographics (drops unknown patients);
5. length of stay and age as built-in expressions.

Nothing is collected to the driver; the only sort happens at the sink.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.clinical import MICROS_PER_DAY, age_at, length_of_stay
from wardline.operators.cohort import (
    CHILD_COUNTS,
    admission_cohort,
    attach_counts,
    clinical_counts,
    is_admission,
    join_demographics,
)
from wardline.operators.timeline import admission_timeline
from wardline.schema import DATASET_COLUMNS
from wardline.session import table_dir, use_utc
from wardline.sources.raw import read_raw_tables

log = logging.getLogger(__name__)


def readmission_dataset(tables: Mapping[str, DataFrame], bucket_width_us: int = MICROS_PER_DAY) -> DataFrame:
    """Build the 20-column labelled dataset from typed raw tables.

    ``tables`` holds ``patients``, ``encounters``, ``conditions``,
    ``medications`` and ``procedures`` as returned by
    :func:`wardline.sources.raw.read_raw_tables`. In place of the last three it may hold
    their ``clinical_counts``, for callers that build the dataset again and again.
    """
    encounters = tables["encounters"]
    timeline = admission_timeline(encounters, is_admission("ENCOUNTERCLASS"), bucket_width_us=bucket_width_us)
    timeline = timeline.withColumnsRenamed({"Id": "__id", "PATIENT": "__patient"})
    same = F.col("encounter_id").eqNullSafe(F.col("__id")) & F.col("patient_id").eqNullSafe(F.col("__patient"))
    admissions = admission_cohort(encounters).join(timeline, same).drop("__id", "__patient")
    counts = tables.get("clinical_counts")
    if counts is None:
        counts = clinical_counts({t: tables[t] for t in CHILD_COUNTS})
    with_counts = attach_counts(admissions, counts)
    enriched = join_demographics(with_counts, tables["patients"])
    derived = {
        "length_of_stay_days": length_of_stay("admit_time", "discharge_time"),
        "age_at_admit": age_at("birth_date", "admit_time"),
    }
    return enriched.select(
        *[(derived[name] if name in derived else F.col(name)).cast(kind).alias(name) for name, kind in DATASET_COLUMNS]
    )


def load_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the five raw tables from ``data_dir`` and return the dataset plan."""
    use_utc(spark)
    return readmission_dataset(read_raw_tables(spark, data_dir))


def ordered(dataset: DataFrame) -> DataFrame:
    """Publication order: admit time ascending with nulls last, then encounter id."""
    return dataset.orderBy(F.col("admit_time").asc_nulls_last(), F.col("encounter_id").asc())


def write_dataset(dataset: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write the dataset as a table in admission order, replacing any earlier version."""
    ordered(dataset).write.mode("overwrite").format(fmt).save(path)


def summarize(dataset: DataFrame) -> dict:
    """Row count, readmissions and readmission rate (one small aggregate)."""
    row = dataset.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("readmitted_30d"), F.lit(0)).alias("readmissions"),
    ).first()
    rows, readmissions = int(row["rows"]), int(row["readmissions"])
    return {"rows": rows, "readmissions": readmissions, "rate": (readmissions / rows) if rows else None}


def build_readmission_dataset(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Job: read the raw tables, build the dataset, write it and report its size.

    The table is written to ``out_path`` (default: this job's folder under the
    shared checkpoint folder), replacing any earlier version, and the written
    table is returned.
    """
    use_utc(spark)
    path = out_path or table_dir(spark, "readmission-dataset", data_dir)
    write_dataset(load_dataset(spark, data_dir), path)
    written = spark.read.parquet(path)
    stats = summarize(written)
    log.info(
        "wrote %d rows to %s; readmissions %d (rate %s)",
        stats["rows"],
        path,
        stats["readmissions"],
        "n/a" if stats["rate"] is None else f"{stats['rate']:.4f}",
    )
    return written


# DuckDB statement of the dataset, with the two temporal features as
# correlated subqueries, used to check the window forms independently.
READMISSION_DATASET_SQL = """
WITH adm AS (
    SELECT Id, PATIENT, START, STOP, ENCOUNTERCLASS, REASONDESCRIPTION, TOTAL_CLAIM_COST, PAYER_COVERAGE
    FROM encounters
    WHERE ENCOUNTERCLASS IN ('inpatient', 'emergency')
),
child AS (
    SELECT ENCOUNTER,
           count(*) FILTER (WHERE t = 'c') AS n_conditions,
           count(*) FILTER (WHERE t = 'm') AS n_medications,
           count(*) FILTER (WHERE t = 'p') AS n_procedures
    FROM (
        SELECT ENCOUNTER, 'c' AS t FROM conditions
        UNION ALL SELECT ENCOUNTER, 'm' FROM medications
        UNION ALL SELECT ENCOUNTER, 'p' FROM procedures
    )
    WHERE ENCOUNTER IS NOT NULL
    GROUP BY ENCOUNTER
)
SELECT
    a.Id AS encounter_id,
    a.PATIENT AS patient_id,
    a.START AS admit_time,
    a.STOP AS discharge_time,
    CAST(date_diff('hour', date_trunc('hour', a.START), date_trunc('hour', a.STOP)) AS DOUBLE) / 24.0
        AS length_of_stay_days,
    a.ENCOUNTERCLASS AS encounter_class,
    a.REASONDESCRIPTION AS admit_reason,
    a.TOTAL_CLAIM_COST AS total_claim_cost,
    a.PAYER_COVERAGE AS payer_coverage,
    p.GENDER AS gender,
    p.RACE AS race,
    p.ETHNICITY AS ethnicity,
    p.MARITAL AS marital_status,
    CAST(year(a.START) - year(p.BIRTHDATE) AS BIGINT) AS age_at_admit,
    CAST(p.INCOME AS BIGINT) AS income,
    CAST((SELECT count(*) FROM encounters e
          WHERE e.PATIENT = a.PATIENT
            AND e.START >= a.START - INTERVAL 365 DAY
            AND e.START < a.START) AS BIGINT) AS encounters_prior_year,
    CAST(coalesce(c.n_conditions, 0) AS BIGINT) AS n_conditions,
    CAST(coalesce(c.n_medications, 0) AS BIGINT) AS n_medications,
    CAST(coalesce(c.n_procedures, 0) AS BIGINT) AS n_procedures,
    CAST(EXISTS (SELECT 1 FROM adm b
                 WHERE b.PATIENT = a.PATIENT
                   AND b.START > a.STOP
                   AND b.START <= a.STOP + INTERVAL 30 DAY) AS INTEGER) AS readmitted_30d
FROM adm a
JOIN patients p ON p.Id = a.PATIENT
LEFT JOIN child c ON c.ENCOUNTER = a.Id
"""
