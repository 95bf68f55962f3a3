"""Small cases made up for the test: odd numbers, texts and repeated deliveries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from wardline.functions.clinical import parse_decimal
from wardline.operators.search import search_rows
from wardline.plans import features, metrics
from wardline.plans.dataset import readmission_dataset
from wardline.sources import files
from wardline.sources.raw import read_raw
from wardline.streaming.incremental import merge_encounters


def test_large_labels_keep_their_row(spark):
    df = spark.createDataFrame([("3000000000",), ("7\n",), ("2",)], "v string")
    assert [tuple(r) for r in features.valid_labels(df, "v").collect()] == [("3000000000", None), ("2", 2)]
    assert [r[0] for r in df.select(parse_decimal("v")).collect()] == [3e9, None, 2.0]


def test_search_sees_all_digits(spark):
    numbers = [0.000123456789012, 1.5e30, -12345678.25, 7.0, 1e-12, float("nan"), None]
    df = spark.createDataFrame([(x,) for x in numbers], "x double")

    def found(pattern):
        return [r.x for r in search_rows(df, pattern).collect()]

    assert found(r"^0\.000123456789012$") == [numbers[0]]
    assert found(r"^15(0){29}\.0$") == [numbers[1]]
    assert found(r"^-12345678\.25$") == [numbers[2]]
    assert found(r"^7\.0$") == [7.0]
    assert found(r"^0\.0{11}1$") == [1e-12]
    assert len(found("[0-9]")) == 5


def test_csv_keeps_spaces_and_empty_text(spark, tmp_path):
    rows = [(1, "  x "), (2, ""), (3, None), (4, 'a "b",\nc')]
    files.write_csv(spark.createDataFrame(rows, "i int, t string"), f"{tmp_path}/t")
    assert sorted(map(tuple, files.read_csv(spark, f"{tmp_path}/t", "i int, t string").collect())) == rows


def test_missing_label_is_an_error(spark):
    df = spark.createDataFrame([(1, 2)], "readmitted int, encounter_id int")
    with pytest.raises(features.MissingLabelError):
        features.select_features(df, [], [])


def test_confusion_counts_by_two_columns(spark):
    rows = [("a", "x", 1, 1), ("a", None, 1, 0), (None, "x", 0, 0), ("b", "x", 0, 1)]
    df = spark.createDataFrame(rows, "g string, h string, readmitted_30d int, predicted int")
    found = {(r.g, r.h): (r.tn, r.fp, r.fn, r.tp) for r in metrics.confusion_counts(df, by=["g", "h"], with_total=True).collect()}
    assert found == {("a", "x"): (0, 0, 0, 1), ("b", "x"): (0, 1, 0, 0), (None, None): (1, 1, 1, 1)}


def test_auc_of_very_large_classes(spark, monkeypatch):
    n = 5_000_000_000
    curve = spark.createDataFrame([(n, 0, n, 0), (0, n, n, n)], "pos long, neg long, tp long, fp long")
    monkeypatch.setattr(metrics, "score_curve", lambda *a: curve)
    r = metrics.ranking_metrics(curve).first()
    assert (r.roc_auc, r.average_precision) == (1.0, 1.0)


def test_merge_keeps_the_newest_version(spark, tmp_path):
    folder = data_dir("sf0.001")
    tables = {t: read_raw(spark, folder, t) for t in ("patients", "encounters", "conditions", "medications", "procedures")}
    encounters = tables["encounters"].where("PATIENT is not null and Id is not null").dropDuplicates(["Id"])
    first, other = [r.PATIENT for r in encounters.groupBy("PATIENT").count().orderBy(F.desc("count"), "PATIENT").limit(2).collect()]
    encounters = encounters.where(F.col("PATIENT").isin(first, other))
    moved = encounters.where(F.col("PATIENT") == first).orderBy("Id").limit(2).withColumn("PATIENT", F.lit(other))
    moved = spark.createDataFrame(moved.collect(), encounters.schema)
    static = {k: v for k, v in tables.items() if k != "encounters"}
    for number, batch in enumerate([encounters, moved, moved]):
        merge_encounters(spark, f"{tmp_path}/table", f"{tmp_path}/store", batch, static, number, 4)
    final = encounters.join(moved.select("Id"), "Id", "left_anti").select(encounters.columns).union(moved)
    expected = readmission_dataset(static | {"encounters": final})
    found = spark.read.parquet(f"{tmp_path}/table").select(expected.columns)
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
