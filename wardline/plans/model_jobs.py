"""Runnable model jobs over a folder of raw record tables.

Like :mod:`wardline.plans.jobs`, each ``run_*`` takes (spark, data_dir) and
returns a DataFrame. Jobs that need the fitted models share one training run
per session and data folder (:func:`wardline.plans.models.training_run`),
which saves both pipelines, the scored hold-out and the metrics under the
shared checkpoint folder; later jobs read those saved outputs.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.plans import explain, fairness
from wardline.plans import features as feat
from wardline.plans import metrics, models
from wardline.plans.boosting import saved_trees
from wardline.plans.dataset import load_dataset
from wardline.schema import KEY, LABEL
from wardline.session import run_dir, table_dir, written
from wardline.sources import files

log = logging.getLogger(__name__)


# ---- split and weights -------------------------------------------------------

def run_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dataset row assigned to 'train' or 'test' (75/25, exact per class, seed 42)."""
    split = feat.stratified_split(load_dataset(spark, data_dir))
    return split.select(KEY, LABEL, "split")


def run_split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and positive rate of the train and test parts."""
    return feat.split_balance(feat.stratified_split(load_dataset(spark, data_dir)))


def run_split_leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients whose admissions fall on both sides of the encounter-level split."""
    return feat.split_leakage(feat.stratified_split(load_dataset(spark, data_dir)))


def run_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced and positive-ratio class weights over the dataset."""
    return feat.class_weight_table(load_dataset(spark, data_dir))


# ---- logistic model ------------------------------------------------------------

def _rows_to_learn(spark: SparkSession, data_dir: str) -> DataFrame:
    """All complete rows with their features, built once: fitting and scoring read them many times."""
    return written(feat.select_features(models.model_rows(load_dataset(spark, data_dir))), "model-rows")


def _logistic_on_all(spark: SparkSession, data_dir: str):
    rows = _rows_to_learn(spark, data_dir)
    spec = feat.fit_feature_spec(rows)
    return rows, spec, models.fit_logistic(rows, spec)


def run_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the balanced L2 logistic model fitted on all complete rows."""
    _, spec, model = _logistic_on_all(spark, data_dir)
    return models.logistic_coefficients(model, spec.names, spark)


def _saved_logistic(spark: SparkSession, data_dir: str):
    rows, spec, model = _logistic_on_all(spark, data_dir)
    path = os.path.join(table_dir(spark, "logistic-model", data_dir), "model")
    files.save_model(model, path, spec)
    return rows, model, path


def run_model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the fitted model and of its saved-and-reloaded copy, row by row."""
    rows, model, path = _saved_logistic(spark, data_dir)
    other = spark.newSession()
    reloaded = files.load_model(path)
    before = models.probability(model, rows).withColumnRenamed("probability", "score_before")
    after = models.probability(reloaded, other.read.parquet(_materialize(rows, spark))).withColumnRenamed(
        "probability", "score_after"
    )
    return before.join(after, KEY, "inner")


def _materialize(df: DataFrame, spark: SparkSession) -> str:
    """Write ``df`` under the shared folder so another session can read it."""
    path = run_dir(spark, "rows")
    df.write.mode("overwrite").parquet(path)
    return path


def run_score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability and class of each complete dataset row from the saved logistic model."""
    rows, _, path = _saved_logistic(spark, data_dir)
    return models.score_rows(files.load_model(path), rows)


# ---- training run and its audits --------------------------------------------------

def _holdout(spark: SparkSession, data_dir: str) -> tuple[models.TrainingRun, DataFrame]:
    run = models.training_run(spark, data_dir)
    return run, files.load_holdout(spark, run.holdout_path)


def run_model_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out ROC-AUC and average precision of both models, read back from the saved JSON."""
    run = models.training_run(spark, data_dir)
    log.info("train rows %d, test rows %d", run.train_rows, run.test_rows)
    return models.read_metrics(spark, run)


def run_holdout_classification_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 per class of both models on the saved hold-out, also printed."""
    run, holdout = _holdout(spark, data_dir)
    precision = {r.model: r.pr_auc for r in models.read_metrics(spark, run).collect()}
    reports = []
    for model, score in ((models.LOGISTIC, "score_logistic"), (models.BOOSTED, "score_boosted")):
        report = metrics.classification_report(holdout, LABEL, score).collect()
        support = {r.label: r.support for r in report}
        print(f"{model}\n{'':14}precision    recall  f1-score   support")
        for r in report:
            ratios = ["" if x is None else f"{x:.3f}" for x in (r.precision, r.recall, r.f1_score)]
            print(f"{r.label:14}" + "".join(f"{x:>9} " for x in ratios) + f"{r.support:>9}")
        if support["accuracy"]:
            print(f"average precision {precision[model] or 0:.3f}, baseline {support['1'] / support['accuracy']:.3f}")
        reports += [(model, *r) for r in report]
    return spark.createDataFrame(
        reports, "model string, label string, precision double, recall double, f1_score double, support bigint"
    )


def run_boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree probabilities of the hold-out rows."""
    _, holdout = _holdout(spark, data_dir)
    return holdout.select(KEY, LABEL, F.col("score_boosted").alias("probability"))


def run_boosted_trees_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the boosted trees on all complete rows, save them and return them node by node.

    Column by column: tree (from 1); node (root 1, children 2i and 2i + 1); the feature that a
    split tests and the threshold below which rows go left; its gain; the node's cover; and a
    leaf's value, which adds to the log-odds. Features are encoded as the saved preprocessing
    does. If all rows have the same label, there is nothing to learn and no node.
    """
    rows = _rows_to_learn(spark, data_dir)
    spec = feat.fit_feature_spec(rows)
    path = os.path.join(table_dir(spark, "boosted-trees", data_dir), "model")
    files.save_model(models.fit_boosted(rows, spec), path, spec)
    # The names are as few as the encoded features.
    name = F.get(F.array(*[F.lit(n) for n in spec.names]), F.col("position")).alias("feature")
    return saved_trees(spark, path).select("tree", "node", name, "threshold", "gain", "cover", "value")


def run_group_audit_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group audit of the boosted model's saved hold-out scores."""
    _, holdout = _holdout(spark, data_dir)
    return fairness.group_audit(holdout, LABEL, "score_boosted")


def run_fairness_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-score the hold-out with the saved boosted model and write the fairness report."""
    run, holdout = _holdout(spark, data_dir)
    rows = feat.valid_labels(holdout.withColumn("__label_text", F.col(LABEL).cast("string")), "__label_text", "__y")
    rows = rows.drop(LABEL).withColumnRenamed("__y", LABEL)
    scored = models.probability(files.load_model(run.boosted_path), rows, ["gender", "race", "age_at_admit", LABEL])
    report = fairness.fairness_report(scored, LABEL, "probability").orderBy("dimension", "group")
    files.write_csv(report, os.path.join(run.root, "fairness_metrics"), single_file=True)
    return report


# ---- explanations ------------------------------------------------------------------

def _explain_inputs(spark: SparkSession, data_dir: str):
    run, holdout = _holdout(spark, data_dir)
    spec = files.load_spec(spark, run.boosted_path)
    return run, holdout, spec


def run_gain_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average-gain importance of each encoded feature, written highest first."""
    run, _, spec = _explain_inputs(spark, data_dir)
    table = explain.gain_importance(explain.tree_nodes(spark, run.boosted_path), spec.names)
    files.write_csv(table.orderBy("rank"), os.path.join(run.root, "feature_importance"), single_file=True)
    return table


def _shap(spark: SparkSession, data_dir: str):
    run, holdout, spec = _explain_inputs(spark, data_dir)
    prep = files.load_model(run.boosted_path)
    encoded = prep.transform(holdout).select(KEY, "features")
    values = explain.shap_values(
        spark,
        encoded,
        explain.tree_nodes(spark, run.boosted_path),
        None,
        spec.names,
        scale=1.0,
    )
    return run, spec, values


def run_shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hold-out row and encoded feature: SHAP value in log-odds and the base value."""
    return _shap(spark, data_dir)[2]


def run_shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute SHAP value per encoded feature, written highest first."""
    run, spec, values = _shap(spark, data_dir)
    table = explain.shap_importance(values, spec.names)
    files.write_csv(table.orderBy("rank"), os.path.join(run.root, "shap_importance"), single_file=True)
    return table


def run_explanation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both explanations of the boosted model, each written as a ranked table, side by side."""
    gain = run_gain_importance(spark, data_dir).select(
        "feature", F.col("importance").alias("gain_importance"), F.col("rank").alias("gain_rank")
    )
    shap = run_shap_importance(spark, data_dir).select(
        "feature", "mean_abs_shap", F.col("rank").alias("shap_rank")
    )
    return gain.join(shap, "feature", "full")
