"""Runnable jobs over a folder of raw record tables.

Each ``run_*`` function takes a Spark session and the folder holding the raw
tables (``patients.parquet``, ``encounters.parquet``, ...) and returns the
job's result as a lazy DataFrame. They compose the operators of
:mod:`wardline.operators` and the plans of :mod:`wardline.plans`; the
``*_SQL`` constants state the same results in DuckDB SQL over the raw tables
and serve as independent checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.clinical import age_at, age_band, age_group, length_of_stay, parse_decimal
from wardline.operators.cohort import (
    admission_cohort,
    attach_counts,
    clinical_counts,
    is_admission,
    join_demographics,
)
from wardline.operators.timeline import admission_timeline
from wardline.operators.episodes import care_episodes, readmission_chains
from wardline.operators.search import search_rows
from wardline.plans import explorer, summaries, validate
from wardline.plans.dataset import READMISSION_DATASET_SQL, build_readmission_dataset, load_dataset, readmission_dataset
from wardline.plans.features import fill_unknown, select_features
from wardline.schema import DATASET_COLUMNS, DATASET_DDL, RAW_COLUMNS
from wardline.session import run_dir, table_dir, use_utc, written
from wardline.sources import files
from wardline.sources.raw import load_table, read_raw, read_raw_tables


def _encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_raw(spark, data_dir, "encounters")


def with_dataset(select_sql: str) -> str:
    """Prefix a statement over ``ds`` with the dataset statement as a CTE."""
    return f"WITH ds AS ({READMISSION_DATASET_SQL})\n{select_sql}"


# ---- raw scans and cohort -------------------------------------------------

def run_raw_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters by column name with declared types (eight columns)."""
    return _encounters(spark, data_dir)


RAW_TABLE_SCAN_SQL = """
SELECT Id, PATIENT, START, STOP, ENCOUNTERCLASS, REASONDESCRIPTION,
       CAST(TOTAL_CLAIM_COST AS DOUBLE) AS TOTAL_CLAIM_COST, CAST(PAYER_COVERAGE AS DOUBLE) AS PAYER_COVERAGE
FROM encounters
"""


def run_admission_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inpatient and emergency encounters under dataset names."""
    return admission_cohort(_encounters(spark, data_dir))


ADMISSION_COHORT_SQL = """
SELECT Id AS encounter_id, PATIENT AS patient_id, START AS admit_time, STOP AS discharge_time,
       ENCOUNTERCLASS AS encounter_class, REASONDESCRIPTION AS admit_reason,
       TOTAL_CLAIM_COST AS total_claim_cost, PAYER_COVERAGE AS payer_coverage
FROM encounters WHERE ENCOUNTERCLASS IN ('inpatient', 'emergency')
"""


def run_length_of_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of stay in days (hour boundaries crossed / 24) for every encounter."""
    enc = _encounters(spark, data_dir)
    return enc.select("Id", length_of_stay("START", "STOP").alias("length_of_stay_days"))


LENGTH_OF_STAY_SQL = """
SELECT Id, CAST(date_diff('hour', date_trunc('hour', START), date_trunc('hour', STOP)) AS DOUBLE) / 24.0
       AS length_of_stay_days
FROM encounters
"""


def run_age_at_admit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-year age at each encounter whose patient is known."""
    use_utc(spark)
    enc = read_raw(spark, data_dir, "encounters", ["Id", "PATIENT", "START"])
    pat = read_raw(spark, data_dir, "patients", ["Id", "BIRTHDATE"]).withColumnRenamed("Id", "__pid")
    joined = enc.join(pat, enc["PATIENT"] == pat["__pid"], "inner")
    return joined.select("Id", age_at("BIRTHDATE", "START").alias("age_at_admit"))


AGE_AT_ADMIT_SQL = """
SELECT e.Id, CAST(year(e.START) - year(p.BIRTHDATE) AS BIGINT) AS age_at_admit
FROM encounters e JOIN patients p ON p.Id = e.PATIENT
"""


def run_readmission_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day readmission flag per admission (skew-safe timeline pass)."""
    enc = _encounters(spark, data_dir)
    tl = admission_timeline(enc, is_admission("ENCOUNTERCLASS"), with_prior=False)
    return tl.select(F.col("Id").alias("encounter_id"), F.col("PATIENT").alias("patient_id"), "readmitted_30d")


READMISSION_LABEL_SQL = """
WITH adm AS (SELECT Id, PATIENT, START, STOP FROM encounters WHERE ENCOUNTERCLASS IN ('inpatient', 'emergency'))
SELECT a.Id AS encounter_id, a.PATIENT AS patient_id,
       CAST(EXISTS (SELECT 1 FROM adm b WHERE b.PATIENT = a.PATIENT AND b.START > a.STOP
                    AND b.START <= a.STOP + INTERVAL 30 DAY) AS INTEGER) AS readmitted_30d
FROM adm a
"""


def run_prior_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters of any class in the 365 days before each admission."""
    enc = _encounters(spark, data_dir)
    tl = admission_timeline(enc, is_admission("ENCOUNTERCLASS"), with_label=False)
    return tl.select(F.col("Id").alias("encounter_id"), "encounters_prior_year")


PRIOR_UTILIZATION_SQL = """
SELECT a.Id AS encounter_id,
       CAST((SELECT count(*) FROM encounters e WHERE e.PATIENT = a.PATIENT
             AND e.START >= a.START - INTERVAL 365 DAY AND e.START < a.START) AS BIGINT) AS encounters_prior_year
FROM encounters a WHERE a.ENCOUNTERCLASS IN ('inpatient', 'emergency')
"""


def run_join_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions with their patient's demographics; unknown patients dropped."""
    use_utc(spark)
    cohort = admission_cohort(_encounters(spark, data_dir)).select("encounter_id", "patient_id")
    return join_demographics(cohort, read_raw(spark, data_dir, "patients"))


JOIN_DEMOGRAPHICS_SQL = """
SELECT e.Id AS encounter_id, e.PATIENT AS patient_id, p.GENDER AS gender, p.RACE AS race,
       p.ETHNICITY AS ethnicity, p.MARITAL AS marital_status, p.BIRTHDATE AS birth_date,
       CAST(p.INCOME AS BIGINT) AS income
FROM encounters e JOIN patients p ON p.Id = e.PATIENT
WHERE e.ENCOUNTERCLASS IN ('inpatient', 'emergency')
"""


def _child_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: read_raw(spark, data_dir, t) for t in ("conditions", "medications", "procedures")}


def run_clinical_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition, medication and procedure rows per encounter."""
    return clinical_counts(_child_tables(spark, data_dir))


_CHILD_COUNTS_SQL = """
SELECT ENCOUNTER AS encounter_id,
       CAST(count(*) FILTER (WHERE t = 'c') AS BIGINT) AS n_conditions,
       CAST(count(*) FILTER (WHERE t = 'm') AS BIGINT) AS n_medications,
       CAST(count(*) FILTER (WHERE t = 'p') AS BIGINT) AS n_procedures
FROM (SELECT ENCOUNTER, 'c' AS t FROM conditions
      UNION ALL SELECT ENCOUNTER, 'm' FROM medications
      UNION ALL SELECT ENCOUNTER, 'p' FROM procedures)
WHERE ENCOUNTER IS NOT NULL
GROUP BY ENCOUNTER
"""
CLINICAL_COUNTS_SQL = _CHILD_COUNTS_SQL


def run_attach_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-admission child counts, zero when none."""
    use_utc(spark)
    cohort = admission_cohort(_encounters(spark, data_dir)).select("encounter_id")
    return attach_counts(cohort, clinical_counts(_child_tables(spark, data_dir)))


ATTACH_COUNTS_SQL = f"""
WITH c AS ({_CHILD_COUNTS_SQL})
SELECT e.Id AS encounter_id,
       CAST(coalesce(c.n_conditions, 0) AS BIGINT) AS n_conditions,
       CAST(coalesce(c.n_medications, 0) AS BIGINT) AS n_medications,
       CAST(coalesce(c.n_procedures, 0) AS BIGINT) AS n_procedures
FROM encounters e LEFT JOIN c ON c.encounter_id = e.Id
WHERE e.ENCOUNTERCLASS IN ('inpatient', 'emergency')
"""


# ---- the dataset and its summaries ----------------------------------------

def run_readmission_dataset_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write (replacing) and return the labelled dataset table."""
    return build_readmission_dataset(spark, data_dir)


def run_readmission_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled dataset as a lazy plan (nothing written)."""
    return load_dataset(spark, data_dir)


def run_cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.cohort_summary(load_dataset(spark, data_dir))


COHORT_SUMMARY_SQL = with_dataset("""
SELECT CAST(count(*) AS BIGINT) AS admissions, CAST(count(DISTINCT patient_id) AS BIGINT) AS patients,
       CAST(count(*) FILTER (WHERE readmitted_30d = 1) AS BIGINT) AS readmissions,
       CAST(count(*) FILTER (WHERE readmitted_30d = 1) AS DOUBLE) / nullif(count(*), 0) AS readmission_rate
FROM ds
""")


def run_dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.dashboard_overview(load_dataset(spark, data_dir))


DASHBOARD_OVERVIEW_SQL = with_dataset("""
SELECT CAST(count(*) AS BIGINT) AS encounters,
       CAST(count(*) FILTER (WHERE readmitted_30d = 1) AS BIGINT) AS readmissions,
       CAST(count(*) FILTER (WHERE readmitted_30d = 1) AS DOUBLE) / nullif(count(*), 0) AS readmission_rate
FROM ds
""")


def run_outcome_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.outcome_distribution(load_dataset(spark, data_dir))


OUTCOME_DISTRIBUTION_SQL = with_dataset("""
SELECT o.outcome, CAST(count(ds.encounter_id) AS BIGINT) AS encounters,
       CAST(count(ds.encounter_id) AS DOUBLE) / nullif((SELECT count(*) FROM ds), 0) AS share
FROM (VALUES ('No readmission', 0), ('30-day readmission', 1)) o(outcome, v)
LEFT JOIN ds ON ds.readmitted_30d = o.v
GROUP BY o.outcome
""")


def run_readmission_rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.readmission_rate_by(load_dataset(spark, data_dir), ["encounter_class", "gender"])


READMISSION_RATE_BY_GROUP_SQL = with_dataset("""
SELECT encounter_class, gender, CAST(count(*) AS BIGINT) AS admissions,
       CAST(count(*) FILTER (WHERE readmitted_30d = 1) AS BIGINT) AS readmissions,
       CAST(count(*) FILTER (WHERE readmitted_30d = 1) AS DOUBLE) / count(*) AS readmission_rate
FROM ds GROUP BY encounter_class, gender
""")


def run_readmission_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.readmission_trend_monthly(load_dataset(spark, data_dir))


READMISSION_TREND_MONTHLY_SQL = with_dataset("""
SELECT strftime(admit_time, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS admissions,
       CAST(count(*) FILTER (WHERE readmitted_30d = 1) AS BIGINT) AS readmissions,
       CAST(count(*) FILTER (WHERE readmitted_30d = 1) AS DOUBLE) / count(*) AS readmission_rate
FROM ds WHERE admit_time IS NOT NULL GROUP BY 1
""")


def run_patient_utilization_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.patient_utilization(load_dataset(spark, data_dir))


PATIENT_UTILIZATION_SUMMARY_SQL = with_dataset("""
SELECT patient_id, CAST(count(*) AS BIGINT) AS admissions,
       CAST(count(*) FILTER (WHERE readmitted_30d = 1) AS BIGINT) AS readmissions,
       sum(total_claim_cost) AS total_claim_cost, min(admit_time) AS first_admit, max(admit_time) AS last_admit,
       CAST(max(encounters_prior_year) AS BIGINT) AS max_prior_year
FROM ds GROUP BY patient_id
""")


def run_cost_by_encounter_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.cost_by_encounter_class(_encounters(spark, data_dir))


COST_BY_ENCOUNTER_CLASS_SQL = """
SELECT lower(trim(ENCOUNTERCLASS)) AS encounter_class, CAST(count(*) AS BIGINT) AS encounters,
       sum(TOTAL_CLAIM_COST) AS total_cost, sum(TOTAL_CLAIM_COST) / count(*) AS mean_cost,
       sum(PAYER_COVERAGE) / nullif(sum(TOTAL_CLAIM_COST), 0) AS coverage_share
FROM encounters GROUP BY 1
"""


def run_approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.approx_distinct_patients(_encounters(spark, data_dir))


def run_approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.approx_stay_quantiles(load_dataset(spark, data_dir))


def run_approx_cost_quantiles_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.approx_cost_quantiles_by_class(_encounters(spark, data_dir))


# ---- per-row derived columns ----------------------------------------------

def run_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = load_dataset(spark, data_dir)
    return ds.select("encounter_id", "age_at_admit", age_band("age_at_admit").alias("age_band"))


AGE_BAND_SQL = with_dataset("""
SELECT encounter_id, age_at_admit,
       CASE WHEN age_at_admit IS NULL THEN NULL WHEN age_at_admit < 18 THEN '0-17'
            WHEN age_at_admit < 40 THEN '18-39' WHEN age_at_admit < 65 THEN '40-64' ELSE '65+' END AS age_band
FROM ds
""")


def run_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = load_dataset(spark, data_dir)
    return ds.select("encounter_id", "age_at_admit", age_group("age_at_admit").alias("age_group"))


AGE_GROUP_SQL = with_dataset("""
SELECT encounter_id, age_at_admit,
       CASE WHEN age_at_admit >= 0 AND age_at_admit < 18 THEN '<18'
            WHEN age_at_admit >= 18 AND age_at_admit < 35 THEN '18-34'
            WHEN age_at_admit >= 35 AND age_at_admit < 50 THEN '35-49'
            WHEN age_at_admit >= 50 AND age_at_admit < 65 THEN '50-64'
            WHEN age_at_admit >= 65 AND age_at_admit < 200 THEN '65+' END AS age_group
FROM ds
""")


def run_fill_unknown_marital(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = fill_unknown(load_dataset(spark, data_dir), ["marital_status"])
    return ds.select("encounter_id", "marital_status", "income", "length_of_stay_days")


FILL_UNKNOWN_MARITAL_SQL = with_dataset("""
SELECT encounter_id, coalesce(marital_status, 'unknown') AS marital_status, income, length_of_stay_days FROM ds
""")


def run_select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_features(load_dataset(spark, data_dir))


SELECT_FEATURES_SQL = with_dataset("""
SELECT encounter_id, length_of_stay_days, total_claim_cost, age_at_admit, income, encounters_prior_year,
       n_conditions, n_medications, n_procedures, gender, race, ethnicity, marital_status, encounter_class,
       readmitted_30d
FROM ds
""")


def run_observation_numeric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric observation results parsed from their exported text."""
    use_utc(spark)
    obs = read_raw(
        spark,
        data_dir,
        "observations",
        {"PATIENT": "string", "ENCOUNTER": "string", "DATE": "timestamp", "CODE": "string", "VALUE": "string", "TYPE": "string"},
    )
    return obs.where(F.col("TYPE") == "numeric").select(
        "PATIENT", "ENCOUNTER", "DATE", "CODE", "VALUE", parse_decimal("VALUE").alias("value_num")
    )


OBSERVATION_NUMERIC_VALUES_SQL = r"""
SELECT PATIENT, ENCOUNTER, DATE, CODE, VALUE,
       CASE WHEN regexp_full_match(trim(VALUE), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(trim(VALUE) AS DOUBLE))
            THEN TRY_CAST(trim(VALUE) AS DOUBLE) END AS value_num
FROM observations WHERE TYPE = 'numeric'
"""



# ---- explorer, exports and validation -------------------------------------

EXPLORER_SEARCH_TABLE = "encounters"
EXPLORER_SEARCH_PATTERN = "Emergency|ward"
ROW_SEARCH_TABLE = "conditions"
ROW_SEARCH_PATTERN = "RENAL.*(failure|lesion)"


def run_data_explorer_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explorer page: up to 500 encounters matching 'Emergency|ward', also offered as CSV."""
    use_utc(spark)
    table = load_table(spark, data_dir, EXPLORER_SEARCH_TABLE)
    return explorer.search_preview(
        table, EXPLORER_SEARCH_PATTERN, csv_path=run_dir(spark, "explorer-preview")
    )


def run_row_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every condition row matching 'RENAL.*(failure|lesion)' in any column."""
    use_utc(spark)
    return search_rows(load_table(spark, data_dir, ROW_SEARCH_TABLE), ROW_SEARCH_PATTERN)


ROW_TEXT_SEARCH_SQL = """
SELECT * FROM conditions
WHERE regexp_matches(strftime(START, '%Y-%m-%d'), 'RENAL.*(failure|lesion)', 'i')
   OR regexp_matches(strftime(STOP, '%Y-%m-%d'), 'RENAL.*(failure|lesion)', 'i')
   OR regexp_matches(PATIENT, 'RENAL.*(failure|lesion)', 'i')
   OR regexp_matches(ENCOUNTER, 'RENAL.*(failure|lesion)', 'i')
   OR regexp_matches(CAST(CODE AS VARCHAR), 'RENAL.*(failure|lesion)', 'i')
   OR regexp_matches(DESCRIPTION, 'RENAL.*(failure|lesion)', 'i')
"""


def run_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of each raw table the explorer offers."""
    return explorer.table_profile(spark, data_dir)


TABLE_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {t})) AS BIGINT) AS columns FROM {t}"
    for t in ("patients", "encounters", "conditions", "observations", "medications", "procedures", "claims")
)


def run_preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 500 dataset rows in admission order, numbered, also offered as CSV."""
    return explorer.preview_rows(load_dataset(spark, data_dir), csv_path=run_dir(spark, "dataset-preview"))


_DATASET_COLUMN_LIST = ", ".join(name for name, _ in DATASET_COLUMNS)

PREVIEW_ROWS_SQL = with_dataset(f"""
SELECT CAST(row_number() OVER (ORDER BY admit_time NULLS LAST, encounter_id) AS INTEGER) AS row_number,
       {_DATASET_COLUMN_LIST}
FROM ds ORDER BY admit_time NULLS LAST, encounter_id LIMIT 500
""")


def run_dataset_ordered_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dataset numbered in admission order and written as CSV in that order."""
    return explorer.ordered_export(load_dataset(spark, data_dir), table_dir(spark, "dataset-ordered-csv", data_dir))


DATASET_ORDERED_EXPORT_SQL = with_dataset(f"""
SELECT CAST(row_number() OVER (ORDER BY admit_time NULLS LAST, encounter_id) AS BIGINT) AS row_number,
       {_DATASET_COLUMN_LIST}
FROM ds
""")


def run_dataset_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dataset as CSV (header, overwrite) and read it back with the declared schema."""
    path = table_dir(spark, "dataset-csv", data_dir)
    files.write_csv(load_dataset(spark, data_dir), path)
    return files.read_csv(spark, path, DATASET_DDL)


def run_readmission_dataset_from_csv(spark: SparkSession, export_dir: str) -> DataFrame:
    """Build the dataset from the CSV exports in ``export_dir`` and write it as CSV in place of the old one."""
    use_utc(spark)
    dataset = written(readmission_dataset(read_raw_tables(spark, export_dir, fmt="csv")), "dataset-from-csv")
    files.write_csv(dataset, table_dir(spark, "dataset-from-csv", export_dir))
    return dataset


def run_raw_tables_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per (table, rule); encounter violations are quarantined with the rule name."""
    use_utc(spark)
    tables = validate.load_for_validation(spark, data_dir)
    quarantine = validate.quarantine_encounters(tables["encounters"], tables["patients"])
    quarantine.write.mode("overwrite").parquet(run_dir(spark, "encounter-quarantine"))
    return validate.validate_tables(tables)


RAW_TABLES_VALIDATE_SQL = validate.RAW_TABLES_VALIDATE_SQL


def run_encounter_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounter rows that break a rule the dataset build relies on, one row per (row, rule)."""
    use_utc(spark)
    tables = validate.load_for_validation(spark, data_dir)
    bad = validate.quarantine_encounters(tables["encounters"], tables["patients"])
    return bad.select("Id", "PATIENT", "START", "STOP", "ENCOUNTERCLASS", "rule")


ENCOUNTER_QUARANTINE_SQL = """
WITH e AS (
    SELECT *, count(*) OVER (PARTITION BY Id) AS copies,
           PATIENT IN (SELECT Id FROM patients WHERE Id IS NOT NULL) AS known
    FROM encounters
)
SELECT Id, PATIENT, START, STOP, ENCOUNTERCLASS, 'start_null' AS rule FROM e WHERE START IS NULL
UNION ALL SELECT Id, PATIENT, START, STOP, ENCOUNTERCLASS, 'stop_null' FROM e WHERE STOP IS NULL
UNION ALL SELECT Id, PATIENT, START, STOP, ENCOUNTERCLASS, 'stop_before_start' FROM e WHERE STOP < START
UNION ALL SELECT Id, PATIENT, START, STOP, ENCOUNTERCLASS, 'class_not_canonical' FROM e
    WHERE ENCOUNTERCLASS IS NULL
       OR ENCOUNTERCLASS NOT IN ('ambulatory', 'wellness', 'outpatient', 'urgentcare', 'emergency', 'inpatient')
UNION ALL SELECT Id, PATIENT, START, STOP, ENCOUNTERCLASS, 'patient_unknown' FROM e WHERE NOT coalesce(known, FALSE)
UNION ALL SELECT Id, PATIENT, START, STOP, ENCOUNTERCLASS, 'id_repeated' FROM e WHERE copies > 1
"""




# ---- episodes and chains ---------------------------------------------------

def run_care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous care episodes: each patient's overlapping or touching encounters merged."""
    enc = _encounters(spark, data_dir)
    return care_episodes(enc, is_admission("ENCOUNTERCLASS"))


CARE_EPISODES_SQL = """
WITH e AS (
    SELECT Id, PATIENT, START, greatest(START, coalesce(STOP, START)) AS fin,
           coalesce(ENCOUNTERCLASS IN ('inpatient', 'emergency'), FALSE) AS adm
    FROM encounters WHERE START IS NOT NULL
),
f AS (
    SELECT *, max(fin) OVER (PARTITION BY PATIENT ORDER BY START, Id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_fin
    FROM e
),
g AS (
    SELECT *, sum(CASE WHEN prev_fin IS NULL OR START > prev_fin THEN 1 ELSE 0 END)
              OVER (PARTITION BY PATIENT ORDER BY START, Id ROWS UNBOUNDED PRECEDING) AS ep
    FROM f
)
SELECT PATIENT AS patient_id, min(START) AS episode_start, max(fin) AS episode_end,
       CAST(count(*) AS BIGINT) AS encounters, CAST(count(*) FILTER (WHERE adm) AS BIGINT) AS admissions
FROM g GROUP BY PATIENT, ep
"""


def run_readmission_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions grouped into chains of successive 30-day readmissions."""
    enc = _encounters(spark, data_dir)
    cohort = enc.where(is_admission("ENCOUNTERCLASS")).select("Id", "PATIENT", "START", "STOP")
    return readmission_chains(cohort)


__all__ = [name for name in dir() if name.startswith("run_") or name.endswith("_SQL")] + [
    "RAW_COLUMNS",
    "read_raw_tables",
]
