"""How far each model feature has moved since the training period.

All features are laid under one another as counts per value and period, so one pass over the
dataset serves them all. Numeric features compare running shares along their values, cut into
value ranges so that no feature is summed in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.clinical import null_nan
from wardline.operators.prefix import running_aggregate
from wardline.plans.dataset import READMISSION_DATASET_SQL, load_dataset
from wardline.plans.metrics import score_buckets
from wardline.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from wardline.session import written

#: Admissions before this instant are the training period.
BASELINE_END = "2022-01-01 00:00:00"


def feature_drift(
    dataset: DataFrame,
    is_baseline: Column,
    numeric: Sequence[str] = NUMERIC_FEATURES,
    categorical: Sequence[str] = CATEGORICAL_FEATURES,
    buckets: int = 256,
) -> DataFrame:
    """One row per feature: rows used in both periods and the distance of their distributions.

    For numbers, ``drift`` is the largest difference between the shares of rows up to a value;
    nulls are left out. For text it is half the sum of differences between the categories'
    shares; null is a category. It is null if a period has no rows.
    """
    none = lambda kind: F.lit(None).cast(kind)
    value = lambda c, number, text: F.struct(F.lit(c).alias("feature"), number.alias("number"), text.alias("text"))
    numbers = [value(c, null_nan(F.col(c).cast("double")), none("string")) for c in numeric]
    texts = [value(c, none("double"), F.col(c).cast("string")) for c in categorical]
    rows = dataset.select(F.coalesce(is_baseline, F.lit(False)).alias("old"), F.explode(F.array(*numbers, *texts)).alias("v"))
    counts = rows.select("old", "v.*").where(F.col("number").isNotNull() | F.col("feature").isin(*categorical))
    counts = counts.groupBy("feature", "number", "text").agg(
        F.count_if("old").alias("old"), F.count_if(~F.col("old")).alias("new")
    )
    counts = written(counts, "value-counts")
    totals = counts.groupBy("feature").agg(F.sum("old").alias("baseline_rows"), F.sum("new").alias("recent_rows"))
    apart = F.abs(F.try_divide("old", "baseline_rows") - F.try_divide("new", "recent_rows"))

    ranged = score_buckets(counts.where(F.col("number").isNotNull()), "number", buckets)
    running = running_aggregate(
        ranged.withColumnsRenamed({"old": "__old", "new": "__new"}),
        ["feature"],
        "__bucket",
        [F.desc("number")],
        [("old", "sum", F.col("__old")), ("new", "sum", F.col("__new"))],
    )
    largest = running.join(totals, "feature").groupBy("feature").agg(F.max(apart).alias("drift"))
    halves = counts.where(F.col("feature").isin(*categorical)).join(totals, "feature").groupBy("feature")
    drift = largest.unionByName(halves.agg((F.sum(apart) / 2).alias("drift")))

    names = dataset.sparkSession.createDataFrame([(c,) for c in (*numeric, *categorical)], "feature string")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return names.join(totals, "feature", "left").join(drift, "feature", "left").select(
        "feature", count("baseline_rows"), count("recent_rows"), "drift"
    )


def run_feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of all model features between the training period and later admissions."""
    return feature_drift(load_dataset(spark, data_dir), F.col("admit_time") < F.lit(BASELINE_END).cast("timestamp"))


_LONG = "\n    UNION ALL ".join(
    [f"SELECT '{c}' AS feature, old, CAST({c} AS DOUBLE) AS x, NULL AS v FROM t WHERE {c} IS NOT NULL" for c in NUMERIC_FEATURES]
    + [f"SELECT '{c}', old, NULL, coalesce({c}, '<null>') FROM t" for c in CATEGORICAL_FEATURES]
)
FEATURE_DRIFT_SQL = f"""
WITH ds AS ({READMISSION_DATASET_SQL}),
t AS (SELECT *, admit_time < TIMESTAMP '{BASELINE_END}' AS old FROM ds),
l AS (
    {_LONG}
),
n AS (SELECT feature, count(*) FILTER (WHERE old) AS o, count(*) FILTER (WHERE NOT old) AS r FROM l GROUP BY feature),
c AS (SELECT feature, x, v, count(*) FILTER (WHERE old) AS o, count(*) FILTER (WHERE NOT old) AS r FROM l GROUP BY feature, x, v),
s AS (SELECT feature, x, sum(o) OVER w AS o, sum(r) OVER w AS r FROM c WHERE x IS NOT NULL WINDOW w AS (PARTITION BY feature ORDER BY x)),
d AS (
    SELECT feature, max(abs(s.o / n.o - s.r / n.r)) AS drift FROM s JOIN n USING (feature) GROUP BY feature
    UNION ALL
    SELECT feature, sum(abs(c.o / n.o - c.r / n.r)) / 2 FROM c JOIN n USING (feature) WHERE x IS NULL GROUP BY feature
)
SELECT feature, CAST(n.o AS BIGINT) AS baseline_rows, CAST(n.r AS BIGINT) AS recent_rows, drift FROM n JOIN d USING (feature)
"""
