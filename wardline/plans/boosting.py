"""Boosted trees for a 0/1 label, grown on gradients and curvature.

Each tree corrects the margin (log-odds) of the trees before it. Over the rows of a node, ``G``
sums the gradient of the weighted log-loss and ``H``, the node's cover, its curvature. A leaf is
worth ``-rate * G / (H + l2)``, and a split gains what ``G ** 2 / (H + l2)`` of both children
exceeds that of the node.

Features are cut into at most 256 bins once. Tasks hold blocks of binned rows with their margins
and sum ``G`` and ``H`` per node, feature and bin. The sums of a level meet in one task, which
picks its splits. So one job finds the splits of a whole tree level, and only these reach the driver.
This loop works on cached blocks of arrays, not on a DataFrame: planning a query for each of over
a thousand short jobs would take longer than the jobs. Where so few rows are left to learn from
that one task holds them all, that task runs the same loop by itself, in a single job.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.session import written

BINS = 256
#: Trees after which the margins are computed anew from the stored rows. It bounds how much work
#: is repeated when an executor is lost.
REFRESH = 20
#: Rows per task. Up to as many in all are learned from in one job: starting a job for each level
#: would take longer than its work.
TASK_ROWS = 100_000
NODE_SCHEMA = "tree int, node int, position int, threshold double, gain double, cover double, value double"


class BoostedTreesModel(Model, MLWritable, MLReadable):
    """Fitted trees as a pipeline stage: adds ``probability`` (of 0 and of 1) to rows with ``features``.

    ``nodes`` has one tuple per node, as in ``NODE_SCHEMA``: trees count from 1, the root is node
    1, and node i leads to 2i where the feature at ``position`` is under ``threshold``, or else
    to 2i + 1. Only splits have a position, threshold and gain, only leaves a value.
    """

    def __init__(self, nodes: list[tuple] | None = None):
        super().__init__()
        self.nodes = nodes or []

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = max((n[0] for n in self.nodes), default=0)
        width = 1 + max((n[1] for n in self.nodes), default=1)
        position = np.full((trees, width), -1)
        threshold, value = np.zeros((trees, width)), np.zeros((trees, width))
        for tree, node, feature, cut, _, _, worth in self.nodes:
            if feature is None:
                value[tree - 1, node] = worth
            else:
                position[tree - 1, node], threshold[tree - 1, node] = feature, cut

        @F.pandas_udf("double")
        def positive(features: pd.Series) -> pd.Series:
            x = np.vstack(features.to_numpy()) if len(features) else np.zeros((0, 1))
            margin = np.zeros(len(x))
            for k in range(trees):
                margin += value[k][_leaf(x.T, position[k], threshold[k])]
            return pd.Series(_sigmoid(margin))

        scored = dataset.withColumn("__p", positive(vector_to_array("features")))
        return scored.withColumn("probability", array_to_vector(F.array(1 - F.col("__p"), F.col("__p")))).drop("__p")

    def write(self) -> MLWriter:
        return _TreesWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _TreesReader(cls)


class _TreesWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        nodes = self.sparkSession.createDataFrame(self.instance.nodes, NODE_SCHEMA)
        nodes.coalesce(1).write.parquet(f"{path}/trees")


class _TreesReader(DefaultParamsReader):
    def load(self, path: str) -> BoostedTreesModel:
        model = super().load(path)
        model.nodes = [tuple(r) for r in self.sparkSession.read.parquet(f"{path}/trees").collect()]
        return model


def saved_trees(spark: SparkSession, model_path: str) -> DataFrame:
    """The node table of a saved pipeline that ends in boosted trees."""
    return spark.read.schema(NODE_SCHEMA).parquet(f"{model_path}/stages/*/trees")


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margin))


def _leaf(x: np.ndarray, position: np.ndarray, threshold: np.ndarray) -> np.ndarray:
    """The node that each column of ``x`` (features by rows) ends in."""
    rows = np.arange(x.shape[1])
    at = np.ones(len(rows), dtype=np.int64)
    while True:
        feature = position[at]
        inner = feature >= 0
        if not inner.any():
            return at
        right = x[feature, rows] >= threshold[at]
        at = np.where(inner, 2 * at + right, at)


def cut_points(rows: DataFrame, bins: int = BINS) -> list[np.ndarray]:
    """Ascending thresholds of each feature in ``rows(features array<double>)``, fewer than ``bins``.

    A feature with at most ``bins`` distinct values is cut between all of them, any other at
    evenly spaced quantiles.
    """

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One value more than there are bins tells that there are too many; the rest isn't needed.
        seen: dict[int, np.ndarray] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
            for k in range(x.shape[1]):
                seen[k] = np.unique(np.append(seen.get(k, x[:0, k]), x[:, k]))[: bins + 1]
        for k, values in seen.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), k, dtype=np.int32)), pa.array(values)], ["position", "value"])

    found = written(rows.select("features").mapInArrow(distinct, "position int, value double").distinct(), "feature-values")
    count = {r.position: r["count"] for r in found.groupBy("position").count().collect()}
    many = sorted(k for k, n in count.items() if n > bins)
    few = found.where(~F.col("position").isin(many)).groupBy("position").agg(F.array_sort(F.collect_list("value")).alias("values"))
    values = {r.position: np.array(r["values"]) for r in few.collect()}
    steps = [i / bins for i in range(1, bins)]
    quantiles = rows.agg(*[F.percentile_approx(F.get("features", F.lit(k)), steps, 10_000).alias(str(k)) for k in many]).first() if many else {}
    cuts = []
    for k in sorted(count):
        if k in many:
            cuts.append(np.unique(quantiles[str(k)]))
        else:
            low, high = values[k][:-1], values[k][1:]
            middle = low + (high - low) / 2
            cuts.append(np.where(middle > low, middle, high))
    return cuts


def _binned(rows: DataFrame, cuts: list[np.ndarray]) -> DataFrame:
    """Blocks of rows: bin numbers (one byte each, feature by feature), labels and weights."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
            bins = np.stack([np.searchsorted(cut, x[:, k], side="right") for k, cut in enumerate(cuts)])
            parts = bins.astype(np.uint8), batch.column(1).to_numpy(), batch.column(2).to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in parts], ["bins", "label", "weight"])

    return rows.select("features", "label", "weight").mapInArrow(read, "bins binary, label binary, weight binary")


def _histograms(block: tuple, position: np.ndarray, last: np.ndarray, slot: np.ndarray) -> np.ndarray:
    """``G`` and ``H`` of a block per open node, feature and bin."""
    bins, label, weight, margin = block
    node = slot[_leaf(bins, position, last)]
    inside = node >= 0
    p = _sigmoid(margin[inside])
    sums = weight[inside] * (p - label[inside]), weight[inside] * p * (1 - p)
    first, count = node[inside] * BINS, int(slot.max()) + 1
    out = np.empty((2, count, len(bins), BINS))
    for k, values in enumerate(bins):
        at = first + values[inside]
        for s in (0, 1):
            out[s, :, k] = np.bincount(at, sums[s], count * BINS).reshape(count, BINS)
    return out


def _best_split(sums: np.ndarray, l2: float, least_cover: float) -> tuple:
    """``G`` and ``H`` of a node, then its best split: gain, feature, bin, ``G`` and ``H`` of the left child.

    ``sums`` holds ``G`` and ``H`` per feature and bin.
    """
    left_g, left_h = sums.cumsum(axis=2)
    all_g, all_h = left_g[:, -1:], left_h[:, -1:]
    right_g, right_h = all_g - left_g, all_h - left_h
    gain = left_g**2 / (left_h + l2) + right_g**2 / (right_h + l2) - all_g**2 / (all_h + l2)
    gain[(left_h < least_cover) | (right_h < least_cover)] = -np.inf
    k, b = np.unravel_index(np.argmax(gain), gain.shape)
    return all_g[0, 0], all_h[0, 0], gain[k, b], k, b, left_g[k, b], left_h[k, b]


def _block(row, forest: list[tuple]) -> tuple:
    """A stored block as arrays, with the margins that the trees in ``forest`` give."""
    label = np.frombuffer(row.label)
    bins = np.frombuffer(row.bins, dtype=np.uint8).reshape(-1, len(label))
    return _add((bins, label, np.frombuffer(row.weight), np.zeros(len(label))), forest)


def _add(block: tuple, forest: list[tuple]) -> tuple:
    bins, label, weight, margin = block
    for position, last, value in forest:
        margin = margin + value[_leaf(bins, position, last)]
    return bins, label, weight, margin


class _SpreadRows:
    """Blocks of rows cached by Spark's executors."""

    def __init__(self, blocks: RDD, cuts: list[np.ndarray]):
        self.blocks, self.current, self.old = blocks, None, None
        # Most features have few bins; only these are sent on.
        self.used = np.arange(BINS) <= np.array([[len(cut)] for cut in cuts])

    def advance(self, forest: list[tuple]) -> None:
        """Bring the margins up to the last tree of ``forest``, when they are next read."""
        if len(forest) % REFRESH == 0:
            following = self.blocks.map(lambda row, forest=list(forest): _block(row, forest))
        else:
            following = self.current.map(lambda block, forest=forest[-1:]: _add(block, forest))
        self.old, self.current = self.current, following.persist()

    def splits(self, shape: tuple[np.ndarray, ...], l2: float, least_cover: float) -> list[tuple]:
        used = self.used

        def sums(block: tuple) -> Iterator[tuple[int, np.ndarray]]:
            return enumerate(_histograms(block, *shape).swapaxes(0, 1)[:, :, used])

        def best(sums: np.ndarray) -> tuple:
            full = np.zeros((2, *used.shape))
            full[:, used] = sums
            return _best_split(full, l2, least_cover)

        # A level's sums are few, so one task picks all its splits. Each further task would cost more
        # than it saves, and report to the driver for every level of every tree.
        found = self.current.flatMap(sums).reduceByKey(np.add, 1).mapValues(best).collectAsMap()
        if self.old is not None:
            self.old.unpersist()
            self.old = None
        return [found[i] for i in range(len(found))]


class _TaskRows:
    """Blocks of rows in the memory of one task."""

    def __init__(self, blocks: Iterator):
        parts = zip(*[_block(row, []) for row in blocks])
        self.current = tuple(np.concatenate(part, axis=-1) for part in parts)

    def advance(self, forest: list[tuple]) -> None:
        self.current = _add(self.current, forest[-1:])

    def splits(self, shape: tuple[np.ndarray, ...], l2: float, least_cover: float) -> list[tuple]:
        return [_best_split(sums, l2, least_cover) for sums in _histograms(self.current, *shape).swapaxes(0, 1)]


def _boost(
    rows: _SpreadRows | _TaskRows,
    cuts: list[np.ndarray],
    trees: int,
    depth: int,
    rate: float,
    l2: float,
    least_cover: float,
    least_gain: float,
) -> list[tuple]:
    """The nodes of all trees."""
    nodes, forest = [], []
    for tree in range(1, trees + 1):
        rows.advance(forest)
        position, last = np.full(2 ** (depth + 1), -1), np.zeros(2 ** (depth + 1), dtype=np.int64)
        value = np.zeros(2 ** (depth + 1))
        # G and H of each node.
        sums: dict[int, tuple[float, float]] = {}
        level = [1]
        for _ in range(depth):
            slot = np.full(len(position), -1)
            slot[level] = np.arange(len(level))
            below = []
            found = rows.splits((position.copy(), last.copy(), slot), l2, least_cover)
            for node, (all_g, all_h, gain, k, b, left_g, left_h) in zip(level, found):
                sums[node] = all_g, all_h
                if gain > least_gain:
                    # Values from cut b on have a bin above b.
                    position[node], last[node] = k, b + 1
                    nodes.append((tree, node, int(k), float(cuts[k][b]), float(gain), float(all_h), None))
                    sums[2 * node] = left_g, left_h
                    sums[2 * node + 1] = all_g - left_g, all_h - left_h
                    below += [2 * node, 2 * node + 1]
            level = below
            if not level:
                break
        for node, (total, cover) in sums.items():
            if position[node] < 0:
                value[node] = -rate * total / (cover + l2)
                nodes.append((tree, node, None, None, None, float(cover), float(value[node])))
        forest.append((position, last, value))
    return nodes


def fit_trees(
    rows: DataFrame,
    trees: int = 300,
    depth: int = 4,
    rate: float = 0.05,
    l2: float = 1.0,
    least_cover: float = 1.0,
    least_gain: float = 1e-6,
) -> BoostedTreesModel:
    """Fit ``trees`` trees of at most ``depth`` splits in a row on ``rows(features, label, weight)``.

    ``features`` is a vector without missing values, ``label`` 0 or 1. A node takes the split of
    largest gain among those that leave both children a cover of ``least_cover``, if it gains
    more than ``least_gain``. With one label only (or no rows) there are no trees, and every
    probability is 0.5.
    """
    typed = rows.select(vector_to_array("features").alias("features"), F.col("label").cast("double"), F.col("weight").cast("double"))
    stored = written(typed, "boosting-rows")
    size = stored.agg(F.count("*").alias("n"), F.count_distinct("label").alias("labels")).first()
    if size.labels < 2:
        return BoostedTreesModel()
    cuts = cut_points(stored)
    blocks = written(_binned(stored, cuts), "boosting-bins").rdd.coalesce(math.ceil(size.n / TASK_ROWS))
    options = cuts, trees, depth, rate, l2, least_cover, least_gain
    if size.n <= TASK_ROWS:
        return BoostedTreesModel(blocks.mapPartitions(lambda part: _boost(_TaskRows(part), *options)).collect())
    rows = _SpreadRows(blocks, cuts)
    nodes = _boost(rows, *options)
    rows.current.unpersist()
    return BoostedTreesModel(nodes)
