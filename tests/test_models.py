"""Models and explanations: properties against brute force and NumPy solutions."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from wardline.plans import explain, features, models
from wardline.plans.metrics import ranking_metrics


def _planted(spark, n=600, seed=3):
    """Rows whose label depends on two features, about 8% positive."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        a, b, c = rng.normal(), rng.normal(), rng.normal()
        y = int(1.6 * a + 1.2 * b + 0.3 * rng.normal() > 2.2)
        rows.append((f"e{i}", float(a), float(b), float(c), "F" if i % 2 else "M", y))
    return spark.createDataFrame(rows, "encounter_id string, a double, b double, c double, g string, readmitted_30d int")


def test_logistic_matches_newton_solution(spark):
    df = _planted(spark)
    spec = features.fit_feature_spec(df, ["a", "b", "c"], ["g"])
    model = models.fit_logistic(df, spec)
    coef = model.stages[-1].coefficients.toArray()
    icpt = model.stages[-1].intercept
    # Same objective solved with Newton's method in NumPy.
    enc = features.encode(df, spec, keep=["readmitted_30d"]).toPandas()
    x = enc[spec.names].to_numpy()
    y = enc["readmitted_30d"].to_numpy().astype(float)
    n, n1 = len(y), y.sum()
    w = np.where(y == 1, n / (2 * n1), n / (2 * (n - n1)))
    xa = np.hstack([x, np.ones((n, 1))])
    beta = np.zeros(xa.shape[1])
    reg = np.eye(xa.shape[1])
    reg[-1, -1] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-xa @ beta))
        grad = xa.T @ (w * (p - y)) + reg @ beta
        hess = (xa * (w * p * (1 - p))[:, None]).T @ xa + reg
        beta -= np.linalg.solve(hess, grad)
    np.testing.assert_allclose(coef, beta[:-1], rtol=1e-4, atol=1e-6)
    assert abs(icpt - beta[-1]) < 1e-4 * max(1.0, abs(beta[-1]))


def test_feature_scaling_uses_population_deviation(spark):
    train = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    spec = features.fit_feature_spec(train, ["x"], [])
    z = [r[0] for r in features.encode(train, spec).collect()]
    np.testing.assert_allclose(z, [-1.224744871, 0.0, 1.224744871], atol=1e-8)
    const = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    spec_c = features.fit_feature_spec(const, ["x"], [])
    probe = spark.createDataFrame([(5.0,), (7.0,), (None,)], "x double")
    assert [r[0] for r in features.encode(probe, spec_c).collect()] == [0.0, 2.0, None]


def test_one_hot_unseen_value_gives_zeros(spark):
    train = spark.createDataFrame([("b",), ("a",)], "c string")
    spec = features.fit_feature_spec(train, [], ["c"])
    assert spec.names == ["cat__c_a", "cat__c_b"]
    probe = spark.createDataFrame([("a",), ("b",), ("z",)], "c string")
    got = [tuple(r) for r in features.encode(probe, spec).collect()]
    assert got == [(1.0, 0.0), (0.0, 1.0), (0.0, 0.0)]


def test_split_quotas_largest_remainder():
    # On a remainder tie (30.5 vs 338.5) the test part gets the further negative.
    assert features.split_quotas(1476, 122) == {1: 30, 0: 339}
    q = features.split_quotas(10, 3)
    assert q[0] + q[1] == 3


def test_stratified_split_is_exact_and_repartition_stable(spark):
    df = _planted(spark, n=500)
    a = features.stratified_split(df)
    b = features.stratified_split(df.repartition(7).orderBy(F.rand(5)))
    qa = {r["encounter_id"]: r["split"] for r in a.collect()}
    qb = {r["encounter_id"]: r["split"] for r in b.collect()}
    assert qa == qb
    counts = df.groupBy("readmitted_30d").count().collect()
    n1 = next(r["count"] for r in counts if r[0] == 1)
    quota = features.split_quotas(500, n1)
    test_rows = [k for k, v in qa.items() if v == "test"]
    assert len(test_rows) == math.ceil(0.25 * 500)
    pos_test = a.where((F.col("split") == "test") & (F.col("readmitted_30d") == 1)).count()
    assert pos_test == quota[1]


def _brute_shap(nodes, weights, x, scale):
    """Exact Shapley values of the cover-weighted tree expectation, by enumeration."""
    by_tree = {}
    for n in nodes:
        by_tree.setdefault(n["treeID"], {})[n["id"]] = n
    used = sorted({n["featureIndex"] for n in nodes if n["leftChild"] >= 0})

    def expect(tree, node_id, subset):
        n = tree[node_id]
        if n["leftChild"] < 0:
            return n["prediction"]
        f, thr = n["featureIndex"], n["threshold"]
        left, right = tree[n["leftChild"]], tree[n["rightChild"]]
        if f in subset:
            return expect(tree, left["id"] if x[f] <= thr else right["id"], subset)
        return (left["cover"] * expect(tree, left["id"], subset) + right["cover"] * expect(tree, right["id"], subset)) / n["cover"]

    def value(subset):
        return sum(scale * weights[t] * expect(tree, 0, subset) for t, tree in by_tree.items())

    phi = np.zeros(len(x))
    d = len(used)
    for i in used:
        others = [j for j in used if j != i]
        for s in range(d):
            for sub in itertools.combinations(others, s):
                wgt = math.factorial(s) * math.factorial(d - s - 1) / math.factorial(d)
                phi[i] += wgt * (value(set(sub) | {i}) - value(set(sub)))
    return phi, value(set())


def test_shap_matches_brute_force_and_adds_up(spark):
    rng = np.random.default_rng(1)
    n = 300
    x = rng.normal(size=(n, 4))
    y = (x[:, 0] + 0.5 * x[:, 1] + rng.normal(scale=0.5, size=n) > 1).astype(int)
    df = spark.createDataFrame(
        [(f"r{i}", Vectors.dense(x[i].tolist()), float(y[i])) for i in range(n)], ["encounter_id", "features", "label"]
    )
    gbt = GBTClassifier(maxIter=3, maxDepth=3, stepSize=0.3, seed=7).fit(df)
    path = spark.conf.get("spark.checkpoint.dir") + "/shap-test-model"
    gbt.write().overwrite().save(path)
    nodes = explain.tree_nodes(spark, path)
    weights = explain.tree_weights(spark, path)
    names = [f"f{i}" for i in range(4)]
    shap = explain.shap_values(spark, df.select("encounter_id", "features"), nodes, weights, names).toPandas()
    margin = {r["encounter_id"]: r["rawPrediction"][1] for r in gbt.transform(df).select("encounter_id", "rawPrediction").collect()}
    node_rows = [r.asDict() for r in nodes.collect()]
    wmap = {r["treeID"]: r["weight"] for r in weights.collect()}
    for rid, grp in list(shap.groupby("encounter_id"))[:25]:
        total = grp["shap_value"].sum() + grp["base_value"].iloc[0]
        assert abs(total - 2 * margin[rid]) < 1e-6
        i = int(rid[1:])
        brute, base = _brute_shap(node_rows, wmap, x[i], 2.0)
        got = grp.set_index("feature").loc[names, "shap_value"].to_numpy()
        np.testing.assert_allclose(got, brute, atol=1e-9)
        assert abs(grp["base_value"].iloc[0] - base) < 1e-9


def test_stump_shap_and_gain(spark):
    # A stump on feature 0: left leaf -1 (cover 3), right leaf 3 (cover 1).
    nodes = [
        {"treeID": 0, "id": 0, "prediction": 0.0, "cover": 4.0, "gain": 3.0, "leftChild": 1, "rightChild": 2, "featureIndex": 0, "threshold": 0.5},
        {"treeID": 0, "id": 1, "prediction": -1.0, "cover": 3.0, "gain": 0.0, "leftChild": -1, "rightChild": -1, "featureIndex": -1, "threshold": None},
        {"treeID": 0, "id": 2, "prediction": 3.0, "cover": 1.0, "gain": 0.0, "leftChild": -1, "rightChild": -1, "featureIndex": -1, "threshold": None},
    ]
    leaves, base = explain.leaf_tables(nodes, {0: 1.0}, scale=1.0)
    assert base == 0.0
    contrib = {}
    for feats, lo, hi, table in leaves:
        for xval in (0.0, 1.0):
            passed = int(lo[0] < xval <= hi[0])
            contrib[xval] = contrib.get(xval, 0.0) + table[passed][0]
    assert contrib == {0.0: -1.0, 1.0: 3.0}
    node_df = spark.createDataFrame(nodes, ", ".join(f"{c} {t}" for c, t in zip(
        explain.NODE_COLUMNS, ["int", "int", "double", "double", "double", "int", "int", "int", "double"])))
    gi = {r["feature"]: r["importance"] for r in explain.gain_importance(node_df, ["x", "y"]).collect()}
    assert gi == {"x": 1.0, "y": 0.0}


@pytest.mark.parametrize("depth", [2, 3])
def test_boosted_model_learns_planted_signal(spark, depth):
    df = _planted(spark, n=800, seed=11)
    split = features.stratified_split(df)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    spec = features.fit_feature_spec(train, ["a", "b", "c"], ["g"])
    model = models.fit_boosted(train, spec, trees=15, depth=depth)
    scored = models.probability(model, test, ["encounter_id", "readmitted_30d"])
    auc = ranking_metrics(scored, score="probability").first()["roc_auc"]
    assert auc > 0.8
    gi = explain.gain_importance(explain.tree_nodes(spark, _save(spark, model, spec)), spec.names).collect()
    top2 = {r["feature"] for r in gi if r["rank"] <= 2}
    assert top2 == {"num__a", "num__b"}


def _save(spark, model, spec):
    from wardline.session import run_dir
    from wardline.sources import files

    path = run_dir(spark, "model-test")
    files.save_model(model, path, spec)
    return path
