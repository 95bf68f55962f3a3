"""Checks of the raw record tables against the rules the dataset build relies on.

Each rule counts violating rows of one table; all rules of a table are
evaluated in one scan where possible (conditional counts), and key lookups are
anti-joins against the distinct keys of the referenced table. Encounter rows
that break a rule are written, tagged with the rule, to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.clinical import parse_decimal
from wardline.schema import CANONICAL_CLASSES
from wardline.sources.raw import load_table

RULE_COLUMNS = "table_name string, rule string, rows bigint, violations bigint"


def _rows(table: str, df: DataFrame, rules: dict[str, F.Column]) -> DataFrame:
    """(table, rule, rows, violations) for row-level rules, in one aggregate."""
    agg = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(cond).alias(name) for name, cond in rules.items()])
    pairs = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).alias("violations")) for name in rules])
    return agg.select(F.lit(table).alias("table_name"), F.explode(pairs).alias("r"), "rows").select(
        "table_name",
        F.col("r.rule").alias("rule"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("r.violations").cast("bigint").alias("violations"),
    )


def _repeated_ids(table: str, df: DataFrame, key: str) -> DataFrame:
    """Rows whose key occurs more than once (every copy counts)."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
    bad = per_key.agg(F.coalesce(F.sum(F.when(F.col("c") > 1, F.col("c"))), F.lit(0)).alias("violations"))
    total = df.agg(F.count(F.lit(1)).alias("rows"))
    return total.crossJoin(bad).select(
        F.lit(table).alias("table_name"), F.lit("id_repeated").alias("rule"), F.col("rows").cast("bigint"),
        F.col("violations").cast("bigint"),
    )


def _unknown_refs(table: str, rule: str, df: DataFrame, col: str, keys: DataFrame, null_counts: bool) -> DataFrame:
    """Rows whose ``col`` is not among ``keys`` (and, with ``null_counts``, null)."""
    distinct_keys = keys.select(F.col(keys.columns[0]).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    missing = df.join(distinct_keys, df[col] == distinct_keys["__k"], "left_anti")
    if not null_counts:
        missing = missing.where(F.col(col).isNotNull())
    bad = missing.agg(F.count(F.lit(1)).alias("violations"))
    total = df.agg(F.count(F.lit(1)).alias("rows"))
    return total.crossJoin(bad).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col("rows").cast("bigint"),
        F.col("violations").cast("bigint"),
    )


def _repeated_rows(table: str, df: DataFrame) -> DataFrame:
    """Rows minus distinct rows: extra copies of exact repeats."""
    total = df.agg(F.count(F.lit(1)).alias("rows"))
    distinct = df.distinct().agg(F.count(F.lit(1)).alias("d"))
    return total.crossJoin(distinct).select(
        F.lit(table).alias("table_name"), F.lit("row_repeated").alias("rule"), F.col("rows").cast("bigint"),
        (F.col("rows") - F.col("d")).cast("bigint").alias("violations"),
    )


def encounter_rules(encounters: DataFrame) -> dict[str, F.Column]:
    """Row-level encounter rules as boolean columns."""
    return {
        "start_null": F.col("START").isNull(),
        "stop_null": F.col("STOP").isNull(),
        "stop_before_start": F.coalesce(F.col("STOP") < F.col("START"), F.lit(False)),
        "class_not_canonical": ~F.coalesce(F.col("ENCOUNTERCLASS").isin(*CANONICAL_CLASSES), F.lit(False)),
    }


def validate_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, rule) with the table's row count and its violating rows."""
    p, e = tables["patients"], tables["encounters"]
    parts = [
        _repeated_ids("patients", p, "Id"),
        _rows("patients", p, {"birthdate_null": F.col("BIRTHDATE").isNull()}),
        _repeated_ids("encounters", e, "Id"),
        _rows("encounters", e, encounter_rules(e)),
        _unknown_refs("encounters", "patient_unknown", e, "PATIENT", p.select("Id"), True),
    ]
    for child in ("conditions", "medications", "procedures"):
        c = tables[child]
        parts.append(_unknown_refs(child, "encounter_unknown", c, "ENCOUNTER", e.select("Id"), True))
        parts.append(_repeated_rows(child, c))
    obs = tables["observations"]
    parts.append(
        _rows("observations", obs, {"value_not_numeric": (F.col("TYPE") == "numeric") & parse_decimal("VALUE").isNull()})
    )
    parts.append(_unknown_refs("claims", "appointment_unknown", tables["claims"], "APPOINTMENTID", e.select("Id"), True))
    parts.append(_repeated_ids("payers", tables["payers"], "Id"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def quarantine_encounters(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Encounter rows breaking any encounter rule, one row per (row, rule), tagged with ``rule``."""
    rules = encounter_rules(encounters)
    ids = patients.select(F.col("Id").alias("__pid")).distinct()
    counts = encounters.groupBy(F.col("Id").alias("__eid")).agg(F.count(F.lit(1)).alias("__copies"))
    flagged = encounters.join(ids, encounters["PATIENT"] == ids["__pid"], "left").join(
        counts, encounters["Id"].eqNullSafe(counts["__eid"]), "left"
    )
    all_rules = dict(rules)
    all_rules["patient_unknown"] = F.col("__pid").isNull()
    all_rules["id_repeated"] = F.col("__copies") > 1
    tags = F.array(*[F.when(cond, F.lit(name)) for name, cond in all_rules.items()])
    return flagged.select(*encounters.columns, F.explode(F.filter(tags, lambda t: t.isNotNull())).alias("rule"))


def load_for_validation(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    names = ["patients", "encounters", "conditions", "medications", "procedures", "observations", "claims", "payers"]
    return {n: load_table(spark, data_dir, n) for n in names}


# DuckDB statement of the rule counts over the raw tables.
RAW_TABLES_VALIDATE_SQL = r"""
SELECT table_name, rule, CAST(rows AS BIGINT) AS rows, CAST(violations AS BIGINT) AS violations FROM (
WITH enc_ids AS (SELECT DISTINCT Id FROM encounters WHERE Id IS NOT NULL),
pat_ids AS (SELECT DISTINCT Id FROM patients WHERE Id IS NOT NULL)
SELECT 'patients' AS table_name, 'id_repeated' AS rule, (SELECT count(*) FROM patients) AS rows,
       (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM patients GROUP BY Id) WHERE c > 1) AS violations
UNION ALL SELECT 'patients', 'birthdate_null', count(*), count(*) FILTER (WHERE BIRTHDATE IS NULL) FROM patients
UNION ALL SELECT 'encounters', 'id_repeated', (SELECT count(*) FROM encounters),
       (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM encounters GROUP BY Id) WHERE c > 1)
UNION ALL SELECT 'encounters', 'start_null', count(*), count(*) FILTER (WHERE START IS NULL) FROM encounters
UNION ALL SELECT 'encounters', 'stop_null', count(*), count(*) FILTER (WHERE STOP IS NULL) FROM encounters
UNION ALL SELECT 'encounters', 'stop_before_start', count(*), count(*) FILTER (WHERE STOP < START) FROM encounters
UNION ALL SELECT 'encounters', 'class_not_canonical', count(*),
       count(*) FILTER (WHERE ENCOUNTERCLASS IS NULL OR ENCOUNTERCLASS NOT IN
                        ('ambulatory', 'wellness', 'outpatient', 'urgentcare', 'emergency', 'inpatient')) FROM encounters
UNION ALL SELECT 'encounters', 'patient_unknown', count(*),
       count(*) FILTER (WHERE PATIENT IS NULL OR PATIENT NOT IN (SELECT Id FROM pat_ids)) FROM encounters
UNION ALL SELECT 'conditions', 'encounter_unknown', count(*),
       count(*) FILTER (WHERE ENCOUNTER IS NULL OR ENCOUNTER NOT IN (SELECT Id FROM enc_ids)) FROM conditions
UNION ALL SELECT 'conditions', 'row_repeated', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM conditions)) FROM conditions
UNION ALL SELECT 'medications', 'encounter_unknown', count(*),
       count(*) FILTER (WHERE ENCOUNTER IS NULL OR ENCOUNTER NOT IN (SELECT Id FROM enc_ids)) FROM medications
UNION ALL SELECT 'medications', 'row_repeated', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM medications)) FROM medications
UNION ALL SELECT 'procedures', 'encounter_unknown', count(*),
       count(*) FILTER (WHERE ENCOUNTER IS NULL OR ENCOUNTER NOT IN (SELECT Id FROM enc_ids)) FROM procedures
UNION ALL SELECT 'procedures', 'row_repeated', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM procedures)) FROM procedures
UNION ALL SELECT 'observations', 'value_not_numeric', count(*),
       count(*) FILTER (WHERE TYPE = 'numeric' AND NOT coalesce(
           regexp_full_match(trim(VALUE), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
           AND isfinite(TRY_CAST(trim(VALUE) AS DOUBLE)), FALSE)) FROM observations
UNION ALL SELECT 'claims', 'appointment_unknown', count(*),
       count(*) FILTER (WHERE APPOINTMENTID IS NULL OR APPOINTMENTID NOT IN (SELECT Id FROM enc_ids)) FROM claims
UNION ALL SELECT 'payers', 'id_repeated', (SELECT count(*) FROM payers),
       (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM payers GROUP BY Id) WHERE c > 1)
)
"""
