"""The labelled dataset and its building blocks against DuckDB statements and hand-made cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from wardline.operators.cohort import is_admission
from wardline.operators.timeline import admission_timeline
from wardline.plans import jobs
from wardline.plans.dataset import READMISSION_DATASET_SQL, load_dataset
from wardline.sources.raw import load_table

SCALES = ["sf0.001", "sf0.01"]


@pytest.mark.parametrize("scale", SCALES)
def test_dataset_matches_sql(spark, scale):
    assert_same_rows(load_dataset(spark, data_dir(scale)), READMISSION_DATASET_SQL, scale)


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.run_raw_table_scan, jobs.RAW_TABLE_SCAN_SQL),
        (jobs.run_admission_cohort, jobs.ADMISSION_COHORT_SQL),
        (jobs.run_length_of_stay, jobs.LENGTH_OF_STAY_SQL),
        (jobs.run_age_at_admit, jobs.AGE_AT_ADMIT_SQL),
        (jobs.run_readmission_label, jobs.READMISSION_LABEL_SQL),
        (jobs.run_prior_utilization, jobs.PRIOR_UTILIZATION_SQL),
        (jobs.run_join_demographics, jobs.JOIN_DEMOGRAPHICS_SQL),
        (jobs.run_clinical_counts, jobs.CLINICAL_COUNTS_SQL),
        (jobs.run_attach_counts, jobs.ATTACH_COUNTS_SQL),
    ],
)
def test_building_blocks_match_sql(spark, job, sql):
    assert_same_rows(job(spark, data_dir("sf0.01")), sql, "sf0.01")


def _ts(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc) if s else None


# Hand-made timeline: (id, patient, class, start, stop, label, prior); None label = not an admission.
TIMELINE = [
    ("1", "a", "inpatient", "2021-01-01 00:00:00", "2021-01-10 00:00:00", 1, 0),
    ("2", "a", "emergency", "2021-01-05 00:00:00", "2021-01-05 01:00:00", 0, 1),
    ("3", "a", "emergency", "2021-02-09 00:00:00", "2021-02-09 02:00:00", 0, 2),
    ("4", "a", "inpatient", "2021-02-09 02:00:00", "2021-02-10 00:00:00", 0, 3),
    ("5", "a", "wellness", "2021-02-15 00:00:00", "2021-02-15 00:30:00", None, None),
    ("6", "a", "emergency", "2021-03-12 00:00:01", None, 0, 5),
    ("7", "b", "emergency", "2021-01-01 00:00:00", "2021-01-01 01:00:00", 0, 0),
    ("8", "b", "emergency", "2022-01-01 00:00:00", "2022-01-01 01:00:00", 0, 1),
    ("9", "b", "inpatient", "2022-01-01 00:00:00", "2022-01-02 00:00:00", 0, 1),
    ("10", "b", "emergency", "2022-01-01 00:00:01", "2022-01-01 01:00:00", 0, 2),
]


@pytest.mark.parametrize("bucket_width_us", [86_400_000_000, 3_600_000_000, 10**15])
def test_timeline_hand_made(spark, bucket_width_us):
    rows = [(i, p, c, _ts(s), _ts(e)) for i, p, c, s, e, _, _ in TIMELINE]
    enc = spark.createDataFrame(rows, "Id string, PATIENT string, ENCOUNTERCLASS string, START timestamp, STOP timestamp")
    out = admission_timeline(enc, is_admission("ENCOUNTERCLASS"), bucket_width_us=bucket_width_us)
    got = {r["Id"]: (r["readmitted_30d"], r["encounters_prior_year"]) for r in out.collect()}
    want = {i: (lab, prior) for i, _, _, _, _, lab, prior in TIMELINE if lab is not None}
    assert got == want


def test_timeline_hot_patient_split_over_buckets(spark):
    """A patient with many encounters gives the same answers whatever the bucket width."""
    base = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for k in range(400):
        start = base + dt.timedelta(hours=37 * k)
        cls = "inpatient" if k % 3 == 0 else ("emergency" if k % 3 == 1 else "ambulatory")
        rows.append((f"e{k}", "hot", cls, start, start + dt.timedelta(hours=5 + k % 50)))
    enc = spark.createDataFrame(rows, "Id string, PATIENT string, ENCOUNTERCLASS string, START timestamp, STOP timestamp")
    fine = admission_timeline(enc, is_admission("ENCOUNTERCLASS"), bucket_width_us=3_600_000_000)
    whole = admission_timeline(enc, is_admission("ENCOUNTERCLASS"), bucket_width_us=10**16)
    a = sorted(tuple(r) for r in fine.collect())
    b = sorted(tuple(r) for r in whole.collect())
    assert a == b
    # brute force
    adm = [r for r in rows if r[2] in ("inpatient", "emergency")]
    for r in fine.collect():
        me = next(x for x in rows if x[0] == r["Id"])
        prior = sum(1 for x in rows if me[3] - dt.timedelta(days=365) <= x[3] < me[3])
        lab = int(any(me[4] < x[3] <= me[4] + dt.timedelta(days=30) for x in adm))
        assert (r["encounters_prior_year"], r["readmitted_30d"]) == (prior, lab)


def test_dataset_plan_has_no_pairwise_join_or_python(spark):
    plan = load_dataset(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for bad in ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_long_text_is_not_sorted_and_label_reads_admissions_only(spark):
    plan = load_dataset(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Window" in line and "REASONDESCRIPTION" in line]
    generated = plan[plan.index("Generate explode") :].splitlines()
    assert "REASONDESCRIPTION" not in generated[0] + generated[1]
    plan = jobs.run_readmission_label(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert all("In(ENCOUNTERCLASS" in line for line in plan.splitlines() if "PushedFilters" in line)


def test_csv_export_gives_the_same_dataset(spark, tmp_path):
    for name in ("patients", "encounters", "conditions", "medications", "procedures"):
        table = load_table(spark, data_dir("sf0.001"), name)
        table.write.csv(f"{tmp_path}/{name}.csv", header=True, escape='"', timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSS")
    assert_same_rows(load_dataset(spark, str(tmp_path)), READMISSION_DATASET_SQL, "sf0.001")


def test_an_encounter_written_twice_counts_once_per_row(spark):
    start = _ts("2021-01-05 00:00:00")
    rows = [("1", "a", "inpatient", _ts("2021-01-01 00:00:00"), start)] + [("2", "a", "emergency", start, start)] * 2
    enc = spark.createDataFrame(rows, "Id string, PATIENT string, ENCOUNTERCLASS string, START timestamp, STOP timestamp")
    out = admission_timeline(enc, is_admission("ENCOUNTERCLASS"))
    assert {r["Id"]: r["encounters_prior_year"] for r in out.collect()} == {"1": 0, "2": 1}


def test_dataset_schema(spark):
    df = load_dataset(spark, data_dir("sf0.001"))
    assert df.columns[0] == "encounter_id" and df.columns[-1] == "readmitted_30d"
    assert dict(df.dtypes)["age_at_admit"] == "bigint"
    assert dict(df.dtypes)["readmitted_30d"] == "int"
    assert df.where(F.col("encounter_id").isNull()).count() == 0


def test_cohort_filter_and_columns_reach_the_scan(spark):
    df = jobs.run_admission_cohort(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(ENCOUNTERCLASS" in plan or "PushedFilters: [IsNotNull(ENCOUNTERCLASS), In(ENCOUNTERCLASS" in plan
    scan_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    for unused in ("DESCRIPTION", "BASE_ENCOUNTER_COST", "REASONCODE", "PAYER,", "CODE:"):
        assert unused not in scan_schema
