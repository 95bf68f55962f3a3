"""Histories, lab values, readmission curves, drift, folds, worklist and billing."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows, data_dir
from pyspark.sql import functions as F

from wardline.operators.cohort import is_admission
from wardline.plans import billing, drift, history, lab_values, models, patient_folds, reasons, survival, worklist
from wardline.plans.features import fit_feature_spec
from wardline.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from wardline.sources.raw import read_raw, read_raw_tables

PATIENT = "patient {:03d}"


@pytest.mark.parametrize(
    "job, sql",
    [
        (history.run_patient_timeline, history.PATIENT_TIMELINE_SQL),
        (lab_values.run_lab_values_at_admission, lab_values.LAB_VALUES_AT_ADMISSION_SQL),
        (survival.run_time_to_readmission_curve, survival.TIME_TO_READMISSION_CURVE_SQL),
        (drift.run_feature_drift_report, drift.FEATURE_DRIFT_SQL),
        (reasons.run_readmission_rate_by_reason, reasons.READMISSION_RATE_BY_REASON_SQL),
        (billing.run_payer_mix_by_class, billing.PAYER_MIX_SQL),
        (billing.run_outstanding_claims_by_status, billing.OUTSTANDING_CLAIMS_SQL),
    ],
)
def test_job_matches_its_statement(spark, job, sql):
    assert_same_rows(job(spark, data_dir("sf0.01")), sql, "sf0.01")


def day(n, hour=0):
    return dt.datetime(2020, 1, 1) + dt.timedelta(days=n, hours=hour)


def stays(spark, rows):
    schema = "Id string, PATIENT string, START timestamp, STOP timestamp, ENCOUNTERCLASS string"
    return spark.createDataFrame(rows, schema)


def _files_read(df):
    """Number of files that the scans of a finished query opened."""
    df.collect()
    plan, files = df._jdf.queryExecution().executedPlan(), 0
    leaves = plan.collectLeaves()
    while leaves.size() == 1 and leaves.apply(0).nodeName() in ("AdaptiveSparkPlan", "ResultQueryStage", "ShuffleQueryStage"):
        node = leaves.apply(0)
        leaves = (node.executedPlan() if node.nodeName() == "AdaptiveSparkPlan" else node.plan()).collectLeaves()
    for i in range(leaves.size()):
        files += leaves.apply(i).metrics().apply("numFiles").value()
    return files


def test_lookup_of_a_patient_reads_few_files(spark, tmp_path):
    # One placeholder patient holds a third of all records.
    rows = [(PATIENT.format(i % 300 if i % 3 else 0), day(i % 900)) for i in range(6000)]
    claims = spark.createDataFrame(rows, "PATIENTID string, SERVICEDATE timestamp").select(
        "*", F.lit("a").alias("APPOINTMENTID"), F.lit(7).alias("DIAGNOSIS1")
    )
    path = f"{tmp_path}/history"
    # So few rows would otherwise be joined in one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        history.write_history(history.patient_history({"claims": claims}), path, rows_per_task=300)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stored = spark.read.parquet(path)
    files = stored.select(F.input_file_name().alias("f"), "patient_id").distinct()
    assert files.where(F.col("patient_id") == PATIENT.format(0)).count() >= 3
    found = history.look_up(spark, path, PATIENT.format(7))
    assert [r.position for r in found.collect()] == list(range(1, 1 + sum(p == PATIENT.format(7) for p, _ in rows)))
    assert _files_read(history.look_up(spark, path, PATIENT.format(7))) < files.select("f").distinct().count() / 8


def test_latest_lab_value_before_discharge(spark):
    encounters = stays(spark, [("a", "p", day(1), day(5), "inpatient"), ("b", "p", day(8), day(9), "emergency"),
                               ("c", "p", day(8), None, "emergency"), ("d", "q", day(1), day(2), "inpatient"),
                               ("e", "p", day(1), day(9), "wellness")])
    observed = [("p", "x", day(0), "1.5", "numeric"), ("p", "x", day(4), "NaN", "numeric"), ("p", "x", day(5), "9", "numeric"),
                ("p", "y", day(6), "3", "numeric"), ("p", "y", day(6), "4", "numeric"), ("p", "y", day(7), "5", "text"),
                ("p", "z", day(9), "8", "numeric"), ("r", "x", day(0), "1", "numeric")]
    observations = spark.createDataFrame(observed * 2, "PATIENT string, CODE string, DATE timestamp, VALUE string, TYPE string")
    found = lab_values.lab_values_at_admission(encounters, observations)
    assert {(r.encounter_id, r.code, r.value, r.observed_at) for r in found.collect()} == {
        ("a", "x", 1.5, day(0)), ("b", "x", 9.0, day(5)), ("b", "y", 4.0, day(6))
    }
    assert found.count() == 3
    assert "CartesianProduct" not in (plan := found._jdf.queryExecution().toString()) and "NestedLoop" not in plan


def test_curve_with_a_death_and_the_end_of_records(spark):
    rows = [("a", "p", day(0), day(10), "inpatient"), ("b", "p", day(12, 1), day(13), "inpatient"),
            ("c", "q", day(0), day(10), "inpatient"), ("d", "r", day(0), day(10), "inpatient"),
            ("e", "r", day(15), None, "inpatient"), ("f", "s", day(20), None, "wellness")]
    patients = spark.createDataFrame([("p", None), ("q", day(14).date())], "Id string, DEATHDATE date")
    curve = survival.readmission_curve(survival.followed_stays(stays(spark, rows), patients)).orderBy("day").collect()
    # Followed: a until day 3 (again), b for 7 days (end), c for 4 days (death), d until day 5 (again).
    assert [(r.day, r.at_risk, r.readmissions) for r in curve] == [(3, 4, 1), (5, 2, 1)]
    assert [r.readmitted_share for r in curve] == pytest.approx([1 / 4, 1 - 3 / 4 * 1 / 2])


def test_drift_is_zero_for_equal_periods_and_symmetric(spark):
    rows = [(i % 2 == 0, float(i // 2 % 7) if i // 2 % 5 else None, "ab"[i // 2 % 2]) for i in range(140)]
    equal = spark.createDataFrame(rows, "old boolean, x double, c string")
    report = {r.feature: r for r in drift.feature_drift(equal, F.col("old"), ["x"], ["c"]).collect()}
    assert report["x"].drift == report["c"].drift == 0 and report["x"].baseline_rows == report["x"].recent_rows == 56
    moved = equal.union(spark.createDataFrame([(True, 50.0, None)] * 14, equal.schema))
    one, other = ({r.feature: r.drift for r in drift.feature_drift(moved, flag, ["x"], ["c"]).collect()} for flag in (F.col("old"), ~F.col("old")))
    assert one == pytest.approx(other) and one == pytest.approx({"x": 14 / 70, "c": 14 / 84})
    assert drift.feature_drift(equal.where("old"), F.col("old"), ["x"], []).first().drift is None


def _dataset(spark, n):
    numbers = [((F.hash("id", F.lit(c)) % 1000) / 100.0).alias(c) for c in NUMERIC_FEATURES]
    texts = [F.lit("x").alias(c) for c in CATEGORICAL_FEATURES]
    again = (F.hash("id") % 3 == 0).cast("int").alias("readmitted_30d")
    key = [F.format_string("e%d", "id").alias("encounter_id"), F.format_string("p%d", F.col("id") % (n // 3)).alias("patient_id")]
    return spark.range(n).select(*key, *numbers, *texts, again)


def test_folds_hold_out_whole_patients(spark):
    data = _dataset(spark, 360)
    scored = patient_folds.cross_validate(data)
    rows = scored.collect()
    again = {r.encounter_id: r.fold for r in patient_folds.cross_validate(data.repartition(3)).collect()}
    assert {r.encounter_id: r.fold for r in rows} == again and len(rows) == 360
    assert len({(r.patient_id, r.fold) for r in rows}) == 120 and {r.fold for r in rows} == set(range(5))
    folds = spark.createDataFrame([(r.encounter_id, r.fold) for r in rows], "encounter_id string, fold int")
    others = data.join(folds.where("fold <> 2"), "encounter_id").drop("fold")
    model = models.fit_logistic(others, fit_feature_spec(others))
    expected = {r.encounter_id: r.probability for r in models.probability(model, data).collect()}
    held = {r.encounter_id: r.probability for r in rows if r.fold == 2}
    assert held == pytest.approx({i: expected[i] for i in held}, rel=1e-3)
    one_class = patient_folds.cross_validate(data.withColumn("readmitted_30d", F.lit(0)))
    assert one_class.where("probability is not null").isEmpty() and one_class.count() == 360


def test_worklist_ignores_what_happens_later(spark):
    tables = read_raw_tables(spark, data_dir("sf0.01"))
    columns = {"Id": "string", "BIRTHDATE": "date", "DEATHDATE": "date", "GENDER": "string", "RACE": "string"}
    columns |= {"ETHNICITY": "string", "MARITAL": "string", "INCOME": "bigint"}
    tables["patients"] = read_raw(spark, data_dir("sf0.01"), "patients", columns)
    later = tables["encounters"].where(is_admission() & (F.col("START") < "2025-12-01")).withColumns(
        {"Id": F.concat(F.lit("later-"), "Id"), "START": F.lit("2025-12-02").cast("timestamp"), "STOP": F.lit("2025-12-03").cast("timestamp")}
    )
    known = {**tables, "encounters": tables["encounters"].where("START < '2025-12-01'")}
    added = {**tables, "encounters": known["encounters"].union(later)}
    one, other = (worklist.followup_worklist(t, trees=2).orderBy("rank").collect() for t in (known, added))
    assert one == other and len(one) > 2
    assert [r["rank"] for r in one] == list(range(1, len(one) + 1))
    assert [r.probability for r in one] == sorted((r.probability for r in one), reverse=True)


def test_rare_reasons_are_pooled(spark):
    rows = [(1, "b", 1)] * 2 + [(1, "a", 0)] * 2 + [(1, None, 0)] * 3 + [(2, "c", 1)] + [(3, None, 0)] + [(None, "d", 1)]
    found = reasons.readmission_rate_by_reason(spark.createDataFrame(rows, "reason_code long, reason string, readmitted_30d int"), 5)
    assert {tuple(r) for r in found.collect()} == {
        ("reason", 1, "a", 7, 2, 2 / 7), ("pooled", None, None, 2, 1, 0.5), ("none", None, None, 1, 1, 1.0)
    }
