"""Explaining the boosted model: gain importance and TreeSHAP values.

The fitted trees are read back as a node table from the saved model (one row
per node: tree, prediction, weighted cover, gain, children and split), so the
explanations work on saved pipelines with the library's own boosted trees or MLlib's.

TreeSHAP (path-dependent, no background data; Lundberg, Erion and Lee 2018).
For a leaf of value ``v`` whose path tests ``d`` distinct features, let
``o_j`` be 1 when a row passes every test on feature ``j`` and ``z_j`` the
product of the cover ratios of those tests. The leaf adds to feature ``i``::

    v * (o_i - z_i) * sum over subsets S of the other d - 1 features of
        |S|! (d - |S| - 1)! / d! * prod(o_j, j in S) * prod(z_j, j not in S)

With ``d <= depth`` there are at most ``2**d`` patterns of ``o`` per leaf, so
each leaf's contributions are tabulated once on the driver (the table is
bounded by the model's size, not the data's) and broadcast; executors only
classify rows into patterns with NumPy, batch by batch, inside
``mapInPandas``. The values are in log-odds: base value + sum of SHAP values =
logit(probability). For MLlib's trees, leaf values are therefore scaled by twice
the tree weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from wardline.plans.boosting import saved_trees

NODE_COLUMNS = ["treeID", "id", "prediction", "cover", "gain", "leftChild", "rightChild", "featureIndex", "threshold"]


def tree_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """The node table of a saved boosted-tree pipeline (or bare folder of an MLlib model).

    A row goes left if its feature is at most the threshold.
    """
    try:
        return _second_order_nodes(saved_trees(spark, model_path))
    except AnalysisException:
        pass  # no such trees in the folder, so they are MLlib's
    for pattern in (f"{model_path}/stages/*/data", f"{model_path}/data"):
        try:
            raw = spark.read.parquet(pattern)
            if "nodeData" in raw.columns:
                break
        except AnalysisException:
            continue
    else:
        raise FileNotFoundError(f"no tree node table under {model_path}")
    return raw.select(
        "treeID",
        F.col("nodeData.id").alias("id"),
        F.col("nodeData.prediction").alias("prediction"),
        F.get(F.col("nodeData.impurityStats"), 0).alias("cover"),
        F.col("nodeData.gain").alias("gain"),
        F.col("nodeData.leftChild").alias("leftChild"),
        F.col("nodeData.rightChild").alias("rightChild"),
        F.col("nodeData.split.featureIndex").alias("featureIndex"),
        F.get(F.col("nodeData.split.leftCategoriesOrThreshold"), 0).alias("threshold"),
    )


def _second_order_nodes(trees: DataFrame) -> DataFrame:
    """The library's own trees as a node table; the result is as small as the model."""
    rows = []
    for t in trees.collect():
        if t.position is None:
            rows.append((t.tree, t.node - 1, t.value, t.cover, 0.0, -1, -1, -1, None))
        else:
            # "Below the threshold" is "at most the number before it".
            last = float(np.nextafter(t.threshold, -np.inf))
            rows.append((t.tree, t.node - 1, 0.0, t.cover, t.gain / t.cover, 2 * t.node - 1, 2 * t.node, t.position, last))
    types = ["int", "int", "double", "double", "double", "int", "int", "int", "double"]
    return trees.sparkSession.createDataFrame(rows, ", ".join(map(" ".join, zip(NODE_COLUMNS, types))))


def tree_weights(spark: SparkSession, model_path: str) -> DataFrame:
    """(treeID, weight) of a saved boosted-tree pipeline."""
    for pattern in (f"{model_path}/stages/*/treesMetadata", f"{model_path}/treesMetadata"):
        try:
            meta = spark.read.parquet(pattern)
            return meta.select(F.col(meta.columns[0]).alias("treeID"), F.col(meta.columns[2]).alias("weight"))
        except AnalysisException:
            continue
    raise FileNotFoundError(f"no tree weights under {model_path}")


def gain_importance(nodes: DataFrame, names: Sequence[str]) -> DataFrame:
    """Mean loss reduction per split, per feature, scaled to sum to 1; unused features get 0.

    A node's loss reduction is its per-unit-weight gain times its weighted
    cover. Rank 1 is the largest, ties by feature name.
    """
    spark = nodes.sparkSession
    splits = nodes.where(F.col("leftChild") >= 0).select(
        F.col("featureIndex").alias("position"), (F.col("gain") * F.col("cover")).alias("reduction")
    )
    per_feature = splits.groupBy("position").agg(F.avg("reduction").alias("mean_gain"))
    catalog = spark.createDataFrame(list(enumerate(names)), "position int, feature string")
    joined = catalog.join(per_feature, "position", "left").select(
        "feature", F.coalesce(F.col("mean_gain"), F.lit(0.0)).alias("mean_gain")
    )
    # One row per encoded feature: the normalising sum and the rank are over a tiny table.
    total = Window.partitionBy(F.lit(1))
    rank = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    scaled = joined.select(
        "feature",
        F.coalesce(F.try_divide(F.col("mean_gain"), F.nullif(F.sum("mean_gain").over(total), F.lit(0.0))), F.lit(0.0)).alias(
            "importance"
        ),
    )
    return scaled.select("feature", "importance", F.row_number().over(rank).cast("int").alias("rank"))


def _subset_weight(s: int, d: int) -> float:
    return math.factorial(s) * math.factorial(d - s - 1) / math.factorial(d)


def leaf_tables(nodes: list[dict], weights: dict[int, float], scale: float = 2.0) -> tuple[list[tuple], float]:
    """Per leaf: (features, lower bounds, upper bounds, contribution table); and the base value.

    ``nodes`` are node-table rows; ``scale`` turns the raw margin into log-odds
    (2 for MLlib's boosted-tree classifier).
    """
    by_tree: dict[int, dict[int, dict]] = {}
    for n in nodes:
        by_tree.setdefault(int(n["treeID"]), {})[int(n["id"])] = n
    leaves: list[tuple] = []
    base = 0.0
    for tree_id, tree in by_tree.items():
        w = scale * float(weights.get(tree_id, 1.0))
        root = tree[0]
        root_cover = float(root["cover"]) or 1.0
        stack = [(0, {})]
        while stack:
            node_id, path = stack.pop()
            node = tree[node_id]
            if node["leftChild"] is None or int(node["leftChild"]) < 0:
                v = w * float(node["prediction"])
                base += v * float(node["cover"]) / root_cover
                feats = sorted(path)
                d = len(feats)
                if d == 0:
                    continue
                lo = np.array([path[f][0] for f in feats])
                hi = np.array([path[f][1] for f in feats])
                z = np.array([path[f][2] for f in feats])
                table = np.zeros((1 << d, d))
                for pattern in range(1 << d):
                    o = np.array([(pattern >> k) & 1 for k in range(d)], dtype=float)
                    for i in range(d):
                        others = [j for j in range(d) if j != i]
                        total = 0.0
                        for s in range(d):
                            for subset in combinations(others, s):
                                term = _subset_weight(s, d)
                                for j in others:
                                    term *= o[j] if j in subset else z[j]
                                total += term
                        table[pattern, i] = v * (o[i] - z[i]) * total
                leaves.append((np.array(feats, dtype=np.int64), lo, hi, table))
                continue
            f = int(node["featureIndex"])
            thr = float(node["threshold"])
            cover = float(node["cover"]) or 1.0
            for child_key, goes_left in (("leftChild", True), ("rightChild", False)):
                child = tree[int(node[child_key])]
                lo_f, hi_f, z_f = path.get(f, (-np.inf, np.inf, 1.0))
                if goes_left:
                    hi_f = min(hi_f, thr)
                else:
                    lo_f = max(lo_f, thr)
                new_path = dict(path)
                new_path[f] = (lo_f, hi_f, z_f * float(child["cover"]) / cover)
                stack.append((int(node[child_key]), new_path))
    return leaves, base


def shap_values(
    spark: SparkSession,
    rows: DataFrame,
    nodes: DataFrame,
    weights: DataFrame | None,
    names: Sequence[str],
    features_col: str = "features",
    key: str = "encounter_id",
    scale: float = 2.0,
) -> DataFrame:
    """One row per (key, feature): SHAP value in log-odds and the common base value.

    Without ``weights`` every tree counts once; ``scale`` is 2 for MLlib's trees, else 1.
    """
    node_rows = [r.asDict() for r in nodes.collect()]
    weight_map = {int(r["treeID"]): float(r["weight"]) for r in weights.collect()} if weights is not None else {}
    leaves, base = leaf_tables(node_rows, weight_map, scale)
    shared = spark.sparkContext.broadcast((leaves, base, list(names)))

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        leaves_, base_, names_ = shared.value
        width = len(names_)
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf["__x"].to_numpy()).astype(float)
            phi = np.zeros((len(pdf), width))
            for feats, lo, hi, table in leaves_:
                cols = x[:, feats]
                passed = (cols > lo) & (cols <= hi)
                pattern = (passed * (1 << np.arange(len(feats)))).sum(axis=1)
                phi[:, feats] += table[pattern]
            yield pd.DataFrame(
                {
                    key: np.repeat(pdf[key].to_numpy(), width),
                    "feature": np.tile(np.array(names_, dtype=object), len(pdf)),
                    "shap_value": phi.reshape(-1),
                    "base_value": np.full(len(pdf) * width, base_),
                }
            )

    prepared = rows.select(key, vector_to_array(features_col).alias("__x"))
    return prepared.mapInPandas(explain, f"{key} string, feature string, shap_value double, base_value double")


def shap_importance(shap: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Mean absolute SHAP value per feature, rank 1 the largest (ties by name); every feature appears."""
    per_feature = shap.groupBy("feature").agg(F.avg(F.abs("shap_value")).alias("mean_abs_shap"))
    if names is not None:
        catalog = shap.sparkSession.createDataFrame([(n,) for n in names], "feature string")
        per_feature = catalog.join(per_feature, "feature", "left").select(
            "feature", F.coalesce(F.col("mean_abs_shap"), F.lit(0.0)).alias("mean_abs_shap")
        )
    # One row per encoded feature, so the ranking window is tiny.
    rank = Window.orderBy(F.col("mean_abs_shap").desc(), F.col("feature").asc())
    return per_feature.select("feature", "mean_abs_shap", F.row_number().over(rank).cast("int").alias("rank"))
