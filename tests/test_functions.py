"""Column functions, approximate summaries and file round trips on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from wardline.functions.clinical import age_at, age_band, age_group, length_of_stay, parse_decimal, threshold_predict
from wardline.plans import features, jobs, summaries
from wardline.schema import DATASET_DDL
from wardline.session import run_dir
from wardline.sources import files

UTC = dt.timezone.utc


def test_length_of_stay_counts_hour_boundaries(spark):
    rows = [
        (dt.datetime(2021, 1, 1, 10, 59, tzinfo=UTC), dt.datetime(2021, 1, 1, 11, 1, tzinfo=UTC)),
        (dt.datetime(2021, 1, 1, 10, 1, tzinfo=UTC), dt.datetime(2021, 1, 1, 10, 59, tzinfo=UTC)),
        (dt.datetime(2021, 1, 2, 0, 0, tzinfo=UTC), dt.datetime(2021, 1, 1, 0, 0, tzinfo=UTC)),
        (dt.datetime(2021, 1, 2, 0, 0, tzinfo=UTC), None),
    ]
    df = spark.createDataFrame(rows, "a timestamp, b timestamp")
    got = [r[0] for r in df.select(length_of_stay("a", "b")).collect()]
    assert got == [1 / 24, 0.0, -1.0, None]


def test_age_ignores_birthday(spark):
    df = spark.createDataFrame([(dt.date(2000, 12, 31), dt.datetime(2018, 1, 1, tzinfo=UTC))], "b date, t timestamp")
    assert df.select(age_at("b", "t")).first()[0] == 18


def test_age_bands_and_groups(spark):
    ages = [17, 18, 34, 35, 39, 40, 49, 50, 64, 65, 200, None, -1]
    df = spark.createDataFrame([(a,) for a in ages], "age bigint")
    out = df.select("age", age_band("age").alias("band"), age_group("age").alias("grp")).collect()
    band = {r["age"]: r["band"] for r in out}
    grp = {r["age"]: r["grp"] for r in out}
    assert [band[a] for a in (17, 18, 39, 40, 64, 65, 200)] == ["0-17", "18-39", "18-39", "40-64", "40-64", "65+", "65+"]
    assert band[None] is None
    assert [grp[a] for a in (17, 18, 34, 35, 49, 50, 64, 65)] == ["<18", "18-34", "18-34", "35-49", "35-49", "50-64", "50-64", "65+"]
    assert grp[200] is None and grp[None] is None and grp[-1] is None


def test_parse_and_labels(spark):
    # Exported result text, including junk forms, made up for the test.
    texts = ["1", "1.0", " 7.2 ", "-3.9", "x", "NaN", None, "", "7,2", "<5", "1e999", "2E3"]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    parsed = [r[0] for r in df.select(parse_decimal("v")).collect()]
    assert parsed == [1.0, 1.0, 7.2, -3.9, None, None, None, None, None, None, None, 2000.0]
    labels = [r["label"] for r in features.valid_labels(df, "v").collect()]
    assert labels == [1, 1, 7, -3, 2000]


def test_threshold_predict_edges(spark):
    df = spark.createDataFrame([(0.5,), (0.4999,), (None,), (float("nan"),)], "s double")
    assert [r[0] for r in df.select(threshold_predict("s")).collect()] == [1, 0, None, None]


def test_approx_quantiles_within_rank_error(spark):
    ds = jobs.run_readmission_dataset(spark, data_dir("sf0.01"))
    got = {r["encounter_class"]: r for r in summaries.approx_stay_quantiles(ds).collect()}
    rows = ds.select("encounter_class", "length_of_stay_days").collect()
    for cls, r in got.items():
        vals = sorted(x[1] for x in rows if x[0] == cls and x[1] is not None)
        m = len(vals)
        assert r["n"] == m
        for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            want_rank = math.ceil(p * m)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[name]]
            assert ranks and min(abs(k - want_rank) for k in ranks) <= max(0.01 * m, 0) + 1e-9


def test_approx_distinct_within_five_percent(spark):
    got = jobs.run_approx_distinct_patients(spark, data_dir("sf0.01")).collect()
    enc = jobs.run_raw_table_scan(spark, data_dir("sf0.01"))
    exact = {r[0]: r[1] for r in enc.groupBy(F.year("START")).agg(F.count_distinct("PATIENT")).collect()}
    for r in got:
        assert abs(r["patients_estimate"] - exact[r["year"]]) <= 0.05 * exact[r["year"]]


def test_csv_round_trip_keeps_odd_text(spark):
    ds = jobs.run_readmission_dataset(spark, data_dir("sf0.001"))
    # Made-up awkward text: quotes, commas, semicolons, a line break and accents.
    odd = ds.limit(3).withColumn("admit_reason", F.lit('He said "no", then; left\nrésumé')).withColumn(
        "marital_status", F.lit(None).cast("string")
    )
    data = ds.unionByName(odd.withColumn("encounter_id", F.concat(F.col("encounter_id"), F.lit("-x"))))
    path = run_dir(spark, "csv-test")
    files.write_csv(data, path)
    back = files.read_csv(spark, path, DATASET_DDL)
    assert back.exceptAll(data).count() == 0 and data.exceptAll(back).count() == 0


def test_outcome_distribution_has_both_rows(spark):
    empty = spark.createDataFrame([], "patient_id string, readmitted_30d int")
    rows = {r["outcome"]: r for r in summaries.outcome_distribution(empty).collect()}
    assert set(rows) == {"No readmission", "30-day readmission"}
    assert rows["No readmission"]["encounters"] == 0 and rows["No readmission"]["share"] is None


@pytest.mark.parametrize("missing", ["START", "PATIENT"])
def test_missing_column_is_named(spark, missing):
    from wardline.sources.raw import MissingColumnError, select_typed

    df = spark.createDataFrame([("a", "b")], "Id string, OTHER string")
    with pytest.raises(MissingColumnError, match=missing):
        select_typed(df, {"Id": "string", missing: "string"}, "encounters")
