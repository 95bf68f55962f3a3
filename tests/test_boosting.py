"""Boosted trees against a plain version that tries every split of every node."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from wardline.plans import boosting, explain, models
from wardline.session import run_dir


def _rows(spark, x, y, w):
    data = [(i, Vectors.dense(r.tolist()), int(a), float(b)) for i, (r, a, b) in enumerate(zip(x, y, w))]
    return spark.createDataFrame(data, ["id", "features", "label", "weight"])


def _plain_trees(x, y, w, trees, depth, rate=0.05):
    """(tree, node) -> (gain, cover, value), and the margins after the last tree."""
    margin, nodes = np.zeros(len(y)), {}
    for tree in range(1, trees + 1):
        p = 1 / (1 + np.exp(-margin))
        g, h = w * (p - y), w * p * (1 - p)

        def worth(rows):
            return g[rows].sum() ** 2 / (h[rows].sum() + 1)

        step, todo = np.zeros(len(y)), [(1, np.ones(len(y), dtype=bool))]
        for node, rows in todo:
            best = (1e-6, None)
            if node < 2**depth:
                for k in range(x.shape[1]):
                    for cut in np.unique(x[rows, k])[1:]:
                        left, right = rows & (x[:, k] < cut), rows & (x[:, k] >= cut)
                        if min(h[left].sum(), h[right].sum()) >= 1:
                            gain = worth(left) + worth(right) - worth(rows)
                            if gain > best[0] + 1e-12:
                                best = gain, (left, right)
            if best[1]:
                nodes[tree, node] = best[0], h[rows].sum(), None
                todo += [(2 * node, best[1][0]), (2 * node + 1, best[1][1])]
            else:
                value = -rate * g[rows].sum() / (h[rows].sum() + 1)
                nodes[tree, node] = None, h[rows].sum(), value
                step[rows] = value
        margin = margin + step
    return nodes, margin


@pytest.mark.parametrize("task_rows", [80, 1000])
def test_trees_equal_a_search_of_all_splits(spark, monkeypatch, task_rows):
    # The rows are spread over tasks or in one; margins are computed anew after every second tree.
    monkeypatch.setattr(boosting, "REFRESH", 2)
    monkeypatch.setattr(boosting, "TASK_ROWS", task_rows)
    rng = np.random.default_rng(4)
    x = np.column_stack([rng.normal(size=240), rng.integers(0, 9, 240), rng.integers(0, 2, 240)]).astype(float)
    y = (x[:, 0] + 0.3 * x[:, 1] + rng.normal(size=240) > 2).astype(int)
    w = np.where(y == 1, 2.5, 1.0)
    rows = _rows(spark, x, y, w).repartition(5)
    model = boosting.fit_trees(rows, trees=5, depth=3)
    want, margin = _plain_trees(x, y, w, 5, 3)
    got = {(t, n): (gain, cover, value) for t, n, _, _, gain, cover, value in model.nodes}
    assert got.keys() == want.keys()
    for key, values in want.items():
        for a, b in zip(got[key], values):
            assert (a is None) == (b is None) and (a is None or abs(a - b) < 1e-9)

    path = run_dir(spark, "trees-test")
    PipelineModel(stages=[model]).write().save(path)
    again = PipelineModel.load(path)
    scored = again.transform(rows).select("id", vector_to_array("probability")[1].alias("p")).collect()
    np.testing.assert_allclose([r.p for r in sorted(scored)], 1 / (1 + np.exp(-margin)), atol=1e-12)

    # The contributions of the features add up to the log-odds, also for values on a threshold.
    keyed = rows.select(F.col("id").cast("string").alias("encounter_id"), "features")
    shap = explain.shap_values(spark, keyed, explain.tree_nodes(spark, path), None, ["a", "b", "c"], scale=1.0)
    total = shap.groupBy("encounter_id").agg((F.sum("shap_value") + F.first("base_value")).alias("m")).collect()
    np.testing.assert_allclose([r.m for r in sorted(total, key=lambda r: int(r.encounter_id))], margin, atol=1e-9)


def test_one_label_or_no_rows_give_no_trees(spark):
    rows = _rows(spark, np.zeros((4, 2)), np.zeros(4), np.ones(4))
    for given in (rows, rows.where("id < 0")):
        model = boosting.fit_trees(given, trees=3)
        assert model.nodes == []
        assert [r.probability[1] for r in model.transform(rows).collect()] == [0.5] * 4


def test_many_values_are_cut_at_quantiles(spark):
    data = [([float(i), float(i % 256), 7.0],) for i in range(3000)]
    cuts = boosting.cut_points(spark.createDataFrame(data, "features array<double>").repartition(4))
    assert len(cuts[0]) == 255 and np.abs(np.diff(cuts[0]) - 3000 / 256).max() < 2
    assert cuts[1].tolist() == [i + 0.5 for i in range(255)]
    assert len(cuts[2]) == 0


def test_a_rewritten_file_is_another_version(spark):
    path = run_dir(spark, "version test")
    seen = set()
    for n in (10, 1000):
        spark.range(n).coalesce(1).write.mode("overwrite").parquet(path)
        (name,) = spark.read.parquet(path).inputFiles()
        seen.add(models._versions(spark, [name])[0][1])
    assert len(seen) == 2


def test_only_the_splits_of_spread_rows_reach_the_driver(spark):
    rng = np.random.default_rng(6)
    cuts = [np.arange(1.0, 200.0), np.array([0.5])]
    y = rng.integers(0, 2, 900).astype(float)
    x = np.column_stack([rng.integers(0, 200, 900) + 20 * y, rng.integers(0, 2, 900)]).tolist()
    data = spark.createDataFrame(list(zip(x, y.tolist(), [1.0] * 900)), "features array<double>, label double, weight double")
    blocks = boosting._binned(data.repartition(3), cuts)
    spread, alone = boosting._SpreadRows(blocks.rdd, cuts), boosting._TaskRows(blocks.collect())
    spread.advance([])
    shape = np.full(4, -1), np.zeros(4, dtype=np.int64), np.array([-1, 0, -1, -1])
    found = spread.splits(shape, 1.0, 1.0)
    assert [len(split) for split in found] == [7]
    np.testing.assert_allclose(found, alone.splits(shape, 1.0, 1.0), atol=1e-9)


def test_one_task_picks_all_splits_of_a_level(spark):
    rng = np.random.default_rng(8)
    x = rng.integers(0, 50, (600, 2)).astype(float)
    y = (x.sum(axis=1) > 50).astype(float)
    data = spark.createDataFrame(list(zip(x.tolist(), y.tolist(), [1.0] * 600)), "features array<double>, label double, weight double")
    cuts = [np.arange(0.5, 49.0)] * 2
    spread = boosting._SpreadRows(boosting._binned(data.repartition(3), cuts).rdd.coalesce(3), cuts)
    spread.advance([])
    position, slot = np.full(8, -1), np.full(8, -1)
    position[1], slot[2:4] = 0, [0, 1]
    last = np.where(position == 0, 25, 0)
    context = spark.sparkContext
    context.setJobGroup("level of two nodes", "splits")
    try:
        found = spread.splits((position, last, slot), 1.0, 1.0)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert len(found) == 2
    tracker = context.statusTracker()
    (job,) = tracker.getJobIdsForGroup("level of two nodes")
    last_stage = max(tracker.getJobInfo(job).stageIds)
    assert tracker.getStageInfo(last_stage).numTasks == 1
