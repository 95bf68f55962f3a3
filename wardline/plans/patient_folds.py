"""Cross-validation with whole patients held out.

A split by encounter has the same patient on both sides, which flatters a model that knows
the patient. Here each patient has one fold, and each fold is scored by a model that was
fitted on the others.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.plans import models
from wardline.plans.dataset import load_dataset
from wardline.plans.metrics import ranking_metrics
from wardline.schema import KEY, LABEL
from wardline.session import table_dir, written

log = logging.getLogger(__name__)
FOLDS = 5


def cross_validate(dataset: DataFrame, folds: int = FOLDS, seed: int = 42) -> DataFrame:
    """Out-of-fold probabilities of the logistic model: encounter_id, patient_id, fold, label, probability.

    A patient's fold is a seeded hash of its id, so it stays the same on every run and when
    rows are added. Scaling, categories and class weights are learned on the other folds
    alone. The probability is null if those hold one class only. Rows with a null numeric
    feature are left out.
    """
    fold = F.pmod(F.xxhash64(F.lit(seed), F.col("patient_id")), F.lit(folds)).cast("int")
    rows = written(models.model_rows(dataset).withColumn("fold", fold), "folds")
    classes = rows.groupBy("fold").agg(F.collect_set(LABEL).alias("labels")).collect()
    keep = [KEY, "patient_id", "fold", LABEL]
    parts = []
    for held in classes:
        others = {label for row in classes if row.fold != held.fold for label in row.labels}
        test = rows.where(F.col("fold") == held.fold)
        if len(others) < 2:
            parts.append(test.select(*keep, F.lit(None).cast("double").alias("probability")))
        else:
            parts.append(models.probability(models.fit_logistic(rows.where(F.col("fold") != held.fold)), test, keep))
    every = parts[0] if parts else rows.select(*keep, F.lit(None).cast("double").alias("probability"))
    for more in parts[1:]:
        every = every.unionByName(more)
    return every


def run_patient_level_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every admission by a model that never saw its patient, and report the ranking quality."""
    path = table_dir(spark, "patient-folds", data_dir)
    cross_validate(load_dataset(spark, data_dir)).write.mode("overwrite").parquet(path)
    scored = spark.read.parquet(path)
    for row in ranking_metrics(scored, LABEL, "probability").collect():
        log.info("out-of-fold ROC-AUC %s, average precision %s", row.roc_auc, row.average_precision)
    return scored
