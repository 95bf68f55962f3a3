"""Ranking metrics, confusion rates and fairness audits on hand-made scores."""

from __future__ import annotations

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from wardline.plans import fairness, metrics

# (label, score) with ties: AUC 13/18, AP 34/45.
CASE = [(1, 0.9), (0, 0.8), (1, 0.8), (0, 0.5), (1, 0.3), (0, 0.1)]


@pytest.fixture
def case(spark):
    rows = [(f"r{i}", y, s, "g1" if i < 3 else "g2") for i, (y, s) in enumerate(CASE)]
    return spark.createDataFrame(rows, "encounter_id string, readmitted_30d int, score double, grp string")


def test_auc_and_ap_hand_case(case):
    m = metrics.ranking_metrics(case).first()
    assert m["roc_auc"] == pytest.approx(13 / 18)
    assert m["average_precision"] == pytest.approx(34 / 45)
    ap = metrics.average_precision(case).first()
    assert ap["baseline"] == pytest.approx(0.5)


def test_auc_is_same_with_one_bucket_or_many(case):
    a = metrics.score_curve(case, buckets=1).orderBy("score").collect()
    b = metrics.score_curve(case, buckets=64).orderBy("score").collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]


def test_curve_laws(case):
    pts = metrics.curve_points(case).orderBy(F.col("threshold").desc()).collect()
    tps = [r["tp"] for r in pts]
    assert tps == sorted(tps)
    assert pts[-1]["tpr"] == 1.0 and pts[-1]["fpr"] == 1.0


def test_auc_null_for_one_class_group(case, spark):
    one = case.where(F.col("readmitted_30d") == 1)
    assert metrics.ranking_metrics(one).first()["roc_auc"] is None
    by = {r["grp"]: r for r in metrics.roc_auc(case, by=["grp"]).collect()}
    assert by["g1"]["n"] == 3


def test_group_metrics_golden_rates(spark):
    # TP 1, FP 8, FN 7, TN 193 expanded into rows.
    rows = [(1, 0.9)] * 1 + [(0, 0.9)] * 8 + [(1, 0.1)] * 7 + [(0, 0.1)] * 193
    df = spark.createDataFrame([("F", y, s) for y, s in rows], "gender string, readmitted_30d int, score double")
    r = fairness.group_metrics(df, "gender").first()
    assert r["precision"] == pytest.approx(1 / 9)
    assert r["tpr"] == pytest.approx(0.125)
    assert r["fpr"] == pytest.approx(8 / 201)
    assert r["n"] == 209


def test_group_audit_suppresses_small_and_zero_rate_when_empty(spark):
    rows = [("a", 0, 0.1, 30)] * 9 + [("b", 0, 0.2, 30)] * 10
    df = spark.createDataFrame(rows, "race string, readmitted_30d int, score double, age_at_admit bigint")
    out = {(r["dimension"], r["group_value"]): r for r in fairness.group_audit(df).collect()}
    small = out[("race", "a")]
    assert small["note"] and small["roc_auc"] is None and small["positive_rate"] is None
    big = out[("race", "b")]
    assert big["note"] is None and big["false_negative_rate"] == 0.0 and big["roc_auc"] is None
    report = {(r["dimension"], r["group"]): r for r in fairness.fairness_report(df).collect()}
    assert report[("Race", "b")]["fnr"] is None


def test_classification_report_undefined_is_zero(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.2)], "readmitted_30d int, score double")
    rep = {r["label"]: r for r in metrics.classification_report(df).collect()}
    assert rep["1"]["precision"] == 0.0 and rep["1"]["support"] == 0
    assert rep["accuracy"]["f1_score"] == 1.0


def test_metric_by_subgroup_picks_rate_columns(spark):
    df = spark.createDataFrame([("M", 1, 0.9, 20)] * 3 + [("F", 0, 0.2, 70)] * 3,
                               "gender string, readmitted_30d int, score double, age_at_admit bigint")
    long = fairness.metric_by_subgroup(fairness.fairness_report(df))
    assert sorted({r["metric"] for r in long.collect()}) == sorted(
        ["readmission_rate", "precision", "tpr", "fnr", "fpr"]
    )


def test_fraction_sanity():
    assert Fraction(13, 18) == Fraction(26, 36)
