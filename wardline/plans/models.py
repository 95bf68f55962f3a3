"""Readmission models: class-weighted logistic regression and boosted trees.

Both stand behind the shared preprocessing of :mod:`wardline.plans.features` and
are saved with it as one ``PipelineModel``. Training is distributed; only model
parameters and statistics of bounded size reach the driver.

* Logistic: L2 with ``C = 1`` and an unpenalised intercept. MLlib minimises
  ``(1 / sum w) * sum(w * logloss) + regParam / 2 * |beta|^2``, so
  ``regParam = 1 / sum w`` gives ``0.5 |beta|^2 + sum(w * logloss)``.
* Boosted trees: grown on gradients and curvature by :mod:`wardline.plans.boosting`,
  with positives weighted negatives / positives.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.clinical import threshold_predict
from wardline.plans import features as feat
from wardline.plans.boosting import fit_trees
from wardline.schema import KEY, LABEL
from wardline.session import run_dir, shared_dir, written
from wardline.sources import files


LOGISTIC = "Logistic Regression"
BOOSTED = "Boosted Trees"


def model_rows(dataset: DataFrame) -> DataFrame:
    """Rows a model sees: marital status filled with 'unknown', no null numeric feature."""
    return feat.complete_rows(feat.fill_unknown(dataset))


def fit_logistic(train: DataFrame, spec: feat.FeatureSpec | None = None, label: str = LABEL, max_iter: int = 1000) -> PipelineModel:
    """Balanced-weight L2 logistic regression behind the feature pipeline."""
    spec = spec or feat.fit_feature_spec(train)
    prep = feat.feature_pipeline(spec)
    weights = feat.class_weights(train, label, "balanced")
    encoded = prep.transform(train.withColumn("__w", feat.weight_column(label, weights))).select(
        "features", F.col(label).cast("double").alias("__label"), "__w"
    )
    total_weight = encoded.agg(F.sum("__w")).first()[0] or 1.0
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="__label",
        weightCol="__w",
        regParam=1.0 / total_weight,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=1e-10,
        family="binomial",
    )
    fitted = lr.fit(encoded)
    return PipelineModel(stages=[*prep.stages, fitted])


def fit_boosted(
    train: DataFrame,
    spec: feat.FeatureSpec | None = None,
    label: str = LABEL,
    trees: int = 300,
    depth: int = 4,
    rate: float = 0.05,
) -> PipelineModel:
    """Boosted trees with positive-ratio weights behind the feature pipeline."""
    spec = spec or feat.fit_feature_spec(train)
    prep = feat.feature_pipeline(spec)
    weights = feat.class_weights(train, label, "ratio")
    encoded = prep.transform(train.withColumn("__w", feat.weight_column(label, weights))).select(
        "features", F.col(label).alias("label"), F.col("__w").alias("weight")
    )
    return PipelineModel(stages=[*prep.stages, fit_trees(encoded, trees, depth, rate)])


def probability(model: PipelineModel, df: DataFrame, keep: list[str] | tuple[str, ...] = (KEY,)) -> DataFrame:
    """Positive-class probability of each row, with ``keep`` columns."""
    scored = model.transform(df)
    return scored.select(*keep, vector_to_array("probability")[1].alias("probability"))


def score_rows(model: PipelineModel, df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """encounter_id, probability and predicted class (1 when probability >= threshold)."""
    p = probability(model, df)
    return p.select(KEY, "probability", threshold_predict("probability", threshold).alias("predicted"))


def logistic_coefficients(model: PipelineModel, names: list[str], spark: SparkSession) -> DataFrame:
    """One row per encoded feature plus 'intercept': the fitted coefficients."""
    lr = model.stages[-1]
    rows = list(zip(names, [float(v) for v in lr.coefficients.toArray()])) + [("intercept", float(lr.intercept))]
    return spark.createDataFrame(rows, "feature string, coefficient double")


@dataclass
class TrainingRun:
    """Where one training run saved its outputs."""

    root: str
    logistic_path: str
    boosted_path: str
    holdout_path: str
    metrics_path: str
    train_rows: int
    test_rows: int


_RUNS: dict[tuple, TrainingRun] = {}


def train_models(spark: SparkSession, dataset: DataFrame, root: str, trees: int = 300, seed: int = 42) -> TrainingRun:
    """Split, fit both models on the training part, score the hold-out and save everything.

    Saves: both pipelines (preprocessing + model), the scored hold-out
    (features, label, both models' scores) keyed by encounter id, and the
    metrics as a JSON array of records. Prints the class balance of each part.
    """
    from wardline.plans.metrics import ranking_metrics

    keep = [KEY, "patient_id", *feat.NUMERIC_FEATURES, *feat.CATEGORICAL_FEATURES, LABEL]
    # The split reads its rows three times.
    rows = written(model_rows(dataset).select(*keep), "training-rows")
    split = feat.stratified_split(rows, LABEL, KEY, 0.25, seed).persist()
    try:
        balance = {r["split"]: r for r in feat.split_balance(split).collect()}
        for part in ("train", "test"):
            r = balance[part]
            print(f"{part}: {r['rows']} rows ({100 * (r['positive_rate'] or 0):.1f}% positive)")
        train = split.where(F.col("split") == "train").drop("split")
        test = split.where(F.col("split") == "test").drop("split")
        spec = feat.fit_feature_spec(train)
        logistic = fit_logistic(train, spec)
        boosted = fit_boosted(train, spec, trees=trees)
        paths = {name: os.path.join(root, name) for name in ("logistic", "boosted", "holdout", "metrics.json")}
        files.save_model(logistic, paths["logistic"], spec)
        files.save_model(boosted, paths["boosted"], spec)
        scored = probability(logistic, test, keep).withColumnRenamed("probability", "score_logistic")
        scored = probability(boosted, scored, [*keep, "score_logistic"]).withColumnRenamed("probability", "score_boosted")
        files.save_holdout(scored, paths["holdout"])
        holdout = files.load_holdout(spark, paths["holdout"])
        long = holdout.select(F.lit(LOGISTIC).alias("model"), LABEL, F.col("score_logistic").alias("score")).unionByName(
            holdout.select(F.lit(BOOSTED).alias("model"), LABEL, F.col("score_boosted").alias("score"))
        )
        m = ranking_metrics(long, LABEL, "score", by=["model"]).select(
            "model", "roc_auc", F.col("average_precision").alias("pr_auc")
        )
        files.write_json_records(m, paths["metrics.json"])
        return TrainingRun(
            root,
            paths["logistic"],
            paths["boosted"],
            paths["holdout"],
            paths["metrics.json"],
            int(balance["train"]["rows"]),
            int(balance["test"]["rows"]),
        )
    finally:
        split.unpersist()


def training_run(spark: SparkSession, data_dir: str, trees: int = 300, seed: int = 42) -> TrainingRun:
    """The training run for ``data_dir``: fitted once per session and version of the input files."""
    from wardline.plans.dataset import load_dataset

    dataset = load_dataset(spark, data_dir)
    key = (_versions(spark, dataset.inputFiles()), shared_dir(spark), trees, seed)
    run = _RUNS.get(key)
    if run is None or not _exists(spark, run.metrics_path):
        run = train_models(spark, dataset, run_dir(spark, "training"), trees, seed)
        _RUNS[key] = run
    return run


def _versions(spark: SparkSession, names: list[str]) -> tuple:
    """Name, size and time of each file, so that a rewritten table counts as another one."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for name in sorted(names):
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name))
        status = path.getFileSystem(conf).getFileStatus(path)
        found.append((name, status.getLen(), status.getModificationTime()))
    return tuple(found)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_metrics(spark: SparkSession, run: TrainingRun) -> DataFrame:
    return files.read_json_records(spark, run.metrics_path, "model string, roc_auc double, pr_auc double")
