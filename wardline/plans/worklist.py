"""Follow-up worklist: discharged admissions that may still come back, by predicted risk.

Everything is seen as of one instant. Encounters that start later don't exist for the job:
not in features, not in labels and not in training. The model learns only from admissions
whose 30 days were over by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.prefix import running_aggregate
from wardline.plans import models
from wardline.plans.dataset import readmission_dataset
from wardline.plans.metrics import score_buckets
from wardline.schema import KEY, LABEL, RAW_COLUMNS
from wardline.session import table_dir, use_utc, written
from wardline.sources.raw import read_raw, read_raw_tables

AS_OF = "2025-12-01 00:00:00"
WINDOW_DAYS = 30


def followup_worklist(tables: dict[str, DataFrame], as_of: str = AS_OF, trees: int = 300) -> DataFrame:
    """Admissions discharged in the 30 days up to ``as_of``, highest readmission risk first.

    Left out are patients who were admitted again or died. ``tables`` are those of the
    readmission dataset, ``patients`` with DEATHDATE. Equal risks rank by encounter_id. If
    the admissions to learn from hold one class only, it is everyone's risk; without any, the
    risk is null. A row with a null numeric feature has no risk and ranks last.
    """
    now = F.lit(as_of).cast("timestamp")
    opened = now - F.make_dt_interval(F.lit(WINDOW_DAYS))
    known = {**tables, "encounters": tables["encounters"].where(F.col("START") <= now)}
    dataset = written(readmission_dataset(known), "known-admissions")

    dead = tables["patients"].where(F.col("DEATHDATE") < F.to_date(now)).select(F.col("Id").alias("patient_id"))
    # Up to now, a later admission is within the window, so the label tells of it.
    listed = dataset.where((F.col("discharge_time") > opened) & (F.col("discharge_time") <= now) & (F.col(LABEL) == 0))
    listed = listed.join(dead, "patient_id", "left_anti")

    past = models.model_rows(dataset.where(F.col("discharge_time") <= opened))
    labels = [row[0] for row in past.select(LABEL).distinct().collect()]
    if len(labels) == 2:
        model = models.fit_boosted(past, trees=trees)
        risk = models.probability(model, models.model_rows(listed))
        listed = listed.join(risk, KEY, "left")
    else:
        listed = listed.withColumn("probability", F.lit(labels[0] if labels else None).cast("double"))

    scored = listed.select(
        KEY,
        "patient_id",
        "discharge_time",
        (F.col("discharge_time") + F.make_dt_interval(F.lit(WINDOW_DAYS))).alias("window_end"),
        "probability",
        F.coalesce("probability", F.lit(-1.0)).alias("__risk"),
        F.lit(0).alias("__all"),
    )
    ranged = score_buckets(written(scored, "worklist-scores"), "__risk", 64)
    order = [F.desc("__risk"), F.col(KEY)]
    ranked = running_aggregate(ranged, ["__all"], "__bucket", order, [("rank", "sum", F.lit(1))])
    return ranked.drop("__risk", "__all", "__bucket").withColumn("rank", F.col("rank").cast("bigint"))


def run_followup_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the worklist, store it in rank order in place of the old one, and return it."""
    use_utc(spark)
    tables = read_raw_tables(spark, data_dir)
    tables["patients"] = read_raw(spark, data_dir, "patients", {**RAW_COLUMNS["patients"], "DEATHDATE": "date"})
    path = table_dir(spark, "followup-worklist", data_dir)
    followup_worklist(tables).orderBy("rank").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
