"""Admission cohort, demographics and per-encounter child counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.schema import ADMISSION_CLASSES

# Raw encounter column -> dataset column, for the admission cohort.
COHORT_RENAMES = {
    "Id": "encounter_id",
    "PATIENT": "patient_id",
    "START": "admit_time",
    "STOP": "discharge_time",
    "ENCOUNTERCLASS": "encounter_class",
    "REASONDESCRIPTION": "admit_reason",
    "TOTAL_CLAIM_COST": "total_claim_cost",
    "PAYER_COVERAGE": "payer_coverage",
}

# Raw patient column -> dataset column.
DEMOGRAPHIC_RENAMES = {
    "GENDER": "gender",
    "RACE": "race",
    "ETHNICITY": "ethnicity",
    "MARITAL": "marital_status",
    "BIRTHDATE": "birth_date",
    "INCOME": "income",
}

# Child table -> count column.
CHILD_COUNTS = {
    "conditions": "n_conditions",
    "medications": "n_medications",
    "procedures": "n_procedures",
}


def is_admission(class_col: Column | str = "ENCOUNTERCLASS", classes: Sequence[str] = ADMISSION_CLASSES) -> Column:
    """Exact, case- and space-sensitive class test ('Emergency' is not an admission)."""
    c = F.col(class_col) if isinstance(class_col, str) else class_col
    return c.isin(*classes)


def admission_cohort(
    encounters: DataFrame,
    classes: Sequence[str] = ADMISSION_CLASSES,
    renames: Mapping[str, str] = COHORT_RENAMES,
) -> DataFrame:
    """Inpatient and emergency encounters under the dataset's column names.

    The class filter is pushed into the file scan; values are unchanged.
    """
    return encounters.where(is_admission("ENCOUNTERCLASS", classes)).select(
        *[F.col(src).alias(dst) for src, dst in renames.items()]
    )


def join_demographics(
    admissions: DataFrame,
    patients: DataFrame,
    patient_col: str = "patient_id",
    renames: Mapping[str, str] = DEMOGRAPHIC_RENAMES,
) -> DataFrame:
    """Inner equi-join adding each admission's patient demographics.

    Admissions whose patient is unknown are dropped. Patient ids are unique,
    so no admission is multiplied. A hot patient key on the admission side is
    split at run time by adaptive skew-join handling; a small patients table
    is broadcast by Spark's size-checked broadcast threshold.
    """
    demo = patients.select(F.col("Id").alias("__pid"), *[F.col(s).alias(d) for s, d in renames.items()])
    joined = admissions.join(demo, admissions[patient_col] == demo["__pid"], "inner")
    return joined.drop("__pid")


def clinical_counts(children: Mapping[str, DataFrame], key: str = "ENCOUNTER") -> DataFrame:
    """Rows per encounter in each child table, in one shuffle.

    The child tables are tagged and unioned; one grouped count per tag runs
    with map-side partial aggregation, so a very busy encounter is reduced
    before the shuffle. Exact repeated rows count each time; null keys are
    ignored. One row per encounter found in any child table.
    """
    tagged = None
    for table, df in children.items():
        part = df.where(F.col(key).isNotNull()).select(F.col(key).alias("encounter_id"), F.lit(table).alias("__t"))
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.groupBy("encounter_id").agg(
        *[F.count_if(F.col("__t") == table).cast("bigint").alias(CHILD_COUNTS.get(table, f"n_{table}")) for table in children]
    )


def attach_counts(admissions: DataFrame, counts: DataFrame, key: str = "encounter_id") -> DataFrame:
    """Left equi-join of per-encounter counts; an encounter with none gets 0.

    ``counts`` holds one row per encounter, so admissions are never multiplied
    and child rows of unknown encounters drop out.
    """
    count_cols = [c for c in counts.columns if c != key]
    renamed = counts.select(F.col(key).alias("__ckey"), *count_cols)
    joined = admissions.join(renamed, admissions[key] == renamed["__ckey"], "left").drop("__ckey")
    return joined.select(
        *[c for c in admissions.columns],
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in count_cols],
    )
