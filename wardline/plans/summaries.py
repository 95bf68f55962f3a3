"""Summaries of the labelled dataset and of raw encounters.

Each is a single grouped aggregate: partial aggregation happens before the
shuffle, so a heavy key (the placeholder patient, a busy class) is reduced in
every map task first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTCOME_LABELS = [(0, "No readmission"), (1, "30-day readmission")]


def _rate(num, den):
    return F.try_divide(num.cast("double"), den.cast("double"))


def cohort_summary(dataset: DataFrame) -> DataFrame:
    """Admissions, distinct patients, readmissions and readmission rate (one row)."""
    s = dataset.agg(
        F.count(F.lit(1)).alias("admissions"),
        F.count_distinct("patient_id").alias("patients"),
        F.count_if(F.col("readmitted_30d") == 1).alias("readmissions"),
    )
    return s.select(
        F.col("admissions").cast("bigint"),
        F.col("patients").cast("bigint"),
        F.col("readmissions").cast("bigint"),
        _rate(F.col("readmissions"), F.nullif(F.col("admissions"), F.lit(0))).alias("readmission_rate"),
    )


def dashboard_overview(dataset: DataFrame) -> DataFrame:
    """Headline numbers: encounters in the dataset, readmissions and their rate."""
    s = dataset.agg(
        F.count(F.lit(1)).alias("encounters"),
        F.count_if(F.col("readmitted_30d") == 1).alias("readmissions"),
    )
    return s.select(
        F.col("encounters").cast("bigint"),
        F.col("readmissions").cast("bigint"),
        _rate(F.col("readmissions"), F.nullif(F.col("encounters"), F.lit(0))).alias("readmission_rate"),
    )


def outcome_distribution(dataset: DataFrame) -> DataFrame:
    """Count and share of each outcome; both rows exist even when a class is empty."""
    counts = dataset.agg(
        *[F.count_if(F.col("readmitted_30d") == v).alias(f"c{v}") for v, _ in OUTCOME_LABELS],
        F.count(F.lit(1)).alias("total"),
    )
    rows = F.array(
        *[F.struct(F.lit(label).alias("outcome"), F.col(f"c{v}").alias("encounters")) for v, label in OUTCOME_LABELS]
    )
    return counts.select(F.explode(rows).alias("r"), "total").select(
        F.col("r.outcome").alias("outcome"),
        F.col("r.encounters").cast("bigint").alias("encounters"),
        _rate(F.col("r.encounters"), F.nullif(F.col("total"), F.lit(0))).alias("share"),
    )


def readmission_rate_by(dataset: DataFrame, by: Sequence[str]) -> DataFrame:
    """Admissions, readmissions and rate per group; null keys form their own group."""
    g = dataset.groupBy(*by).agg(
        F.count(F.lit(1)).alias("admissions"),
        F.count_if(F.col("readmitted_30d") == 1).alias("readmissions"),
    )
    return g.select(
        *by,
        F.col("admissions").cast("bigint"),
        F.col("readmissions").cast("bigint"),
        _rate(F.col("readmissions"), F.col("admissions")).alias("readmission_rate"),
    )


def readmission_trend_monthly(dataset: DataFrame) -> DataFrame:
    """Admissions, readmissions and rate per calendar month ('yyyy-MM', UTC) of admission.

    Labels are not censored: the last months have less follow-up.
    """
    with_month = dataset.where(F.col("admit_time").isNotNull()).withColumn(
        "month", F.date_format("admit_time", "yyyy-MM")
    )
    return readmission_rate_by(with_month, ["month"])


def patient_utilization(dataset: DataFrame) -> DataFrame:
    """Per patient: admissions, readmissions, claim cost, first and last admission, peak prior use."""
    return dataset.groupBy("patient_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("admissions"),
        F.count_if(F.col("readmitted_30d") == 1).cast("bigint").alias("readmissions"),
        F.sum("total_claim_cost").alias("total_claim_cost"),
        F.min("admit_time").alias("first_admit"),
        F.max("admit_time").alias("last_admit"),
        F.max("encounters_prior_year").cast("bigint").alias("max_prior_year"),
    )


def normalized_class(col: str = "ENCOUNTERCLASS"):
    """Encounter class with surrounding spaces removed and lower-cased."""
    return F.lower(F.trim(F.col(col)))


def cost_by_encounter_class(encounters: DataFrame) -> DataFrame:
    """Encounters, claim cost, mean cost and payer coverage share per normalised class."""
    g = encounters.groupBy(normalized_class().alias("encounter_class")).agg(
        F.count(F.lit(1)).alias("encounters"),
        F.sum("TOTAL_CLAIM_COST").alias("total_cost"),
        F.sum("PAYER_COVERAGE").alias("coverage"),
    )
    return g.select(
        "encounter_class",
        F.col("encounters").cast("bigint"),
        F.col("total_cost"),
        _rate(F.col("total_cost"), F.col("encounters")).alias("mean_cost"),
        _rate(F.col("coverage"), F.nullif(F.col("total_cost"), F.lit(0.0))).alias("coverage_share"),
    )


def approx_distinct_patients(encounters: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Encounters and estimated distinct patients per UTC calendar year of start.

    HyperLogLog++ with relative standard deviation ``rsd``: the sketch is
    merged across partitions, so memory does not grow with the data.
    """
    g = encounters.where(F.col("START").isNotNull()).groupBy(F.year("START").alias("year")).agg(
        F.count(F.lit(1)).alias("encounters"),
        F.approx_count_distinct("PATIENT", rsd).alias("patients_estimate"),
    )
    return g.select(
        F.col("year").cast("int"),
        F.col("encounters").cast("bigint"),
        F.col("patients_estimate").cast("double"),
    )


def approx_quantiles(
    df: DataFrame, by: str, value: str, probabilities: Sequence[float], names: Sequence[str], accuracy: int = 10000
) -> DataFrame:
    """Per group: non-null count and approximate quantiles of ``value``.

    Spark's streaming quantile sketch keeps the rank error within
    ``count / accuracy`` and always returns a value present in the data.
    """
    g = df.groupBy(by).agg(
        F.count(value).alias("n"),
        F.percentile_approx(value, list(probabilities), accuracy).alias("__q"),
    )
    return g.select(
        F.col(by),
        F.col("n").cast("bigint"),
        *[F.col("__q")[i].cast("double").alias(name) for i, name in enumerate(names)],
    )


def approx_stay_quantiles(dataset: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of length of stay per admission class."""
    return approx_quantiles(dataset, "encounter_class", "length_of_stay_days", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def approx_cost_quantiles_by_class(encounters: DataFrame) -> DataFrame:
    """Median and 95th percentile of claim cost per normalised class over all encounters."""
    df = encounters.select(normalized_class().alias("encounter_class"), "TOTAL_CLAIM_COST")
    return approx_quantiles(df, "encounter_class", "TOTAL_CLAIM_COST", [0.5, 0.95], ["p50", "p95"])
