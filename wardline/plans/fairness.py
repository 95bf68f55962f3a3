"""Fairness audits of thresholded scores across demographic groups.

Two audits with deliberately different conventions:

* :func:`group_audit` - ROC-AUC, false-negative and false-positive rates per
  group, rounded to 3 places (half to even); an empty denominator counts as 1
  (so the rate is 0) and groups under ``min_n`` rows are suppressed with a note.
* :func:`group_metrics` / :func:`fairness_report` - the full set of
  confusion-matrix rates, unrounded, null where a denominator is empty, for
  groups of any size.

Every dimension is unpivoted into ``(dimension, group)`` rows first, so all
dimensions are audited by one grouped aggregate (one shuffle) rather than one
job per dimension.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.clinical import age_band, age_group, threshold_predict
from wardline.plans.metrics import ranking_metrics
from wardline.session import written

SMALL_GROUP_NOTE = "sample too small (<10) for a reliable estimate"

# Rates the report holds, by the counts they divide.
RATE_COLUMNS = ["readmission_rate", "accuracy", "precision", "tpr", "fnr", "fpr", "tnr"]

# Report columns charted per subgroup: names containing one of these.
METRIC_KEYWORDS = ("fnr", "tpr", "fpr", "precision", "recall", "rate")


class NoAuditDimensionError(ValueError):
    """None of the requested audit dimensions is present."""


def audit_dimensions(df: DataFrame) -> dict[str, Column]:
    """The group-audit dimensions: race, gender and the four-band age."""
    dims: dict[str, Column] = {}
    for name in ("race", "gender"):
        if name in df.columns:
            dims[name] = F.col(name).cast("string")
    if "age_at_admit" in df.columns:
        dims["age_band"] = age_band("age_at_admit")
    return dims


def report_dimensions(df: DataFrame) -> dict[str, Column]:
    """The fairness-report dimensions: Gender, Race and the five-group age."""
    dims: dict[str, Column] = {}
    if "gender" in df.columns:
        dims["Gender"] = F.col("gender").cast("string")
    if "race" in df.columns:
        dims["Race"] = F.col("race").cast("string")
    if "age_at_admit" in df.columns:
        dims["Age Group"] = age_group("age_at_admit")
    return dims


def unpivot_groups(df: DataFrame, dimensions: Mapping[str, Column], keep: Sequence[str]) -> DataFrame:
    """One row per input row and dimension: ``dimension``, ``group`` and ``keep`` columns.

    Null groups are dropped.
    """
    if not dimensions:
        raise NoAuditDimensionError("no audit dimension is present")
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), c.alias("group")) for d, c in dimensions.items()])
    return (
        df.select(*keep, F.explode(pairs).alias("__d"))
        .select(*keep, F.col("__d.dimension").alias("dimension"), F.col("__d.group").alias("group"))
        .where(F.col("group").isNotNull())
    )


def _counts(y: Column, p: Column) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    ]


def _div(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), F.nullif(den, F.lit(0)).cast("double"))


def rates_from_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Confusion-matrix rates from n, tp, fp, fn, tn; null on an empty denominator."""
    tp, fp, fn, tn, n = (F.col(c) for c in ("tp", "fp", "fn", "tn", "n"))
    return counts.select(
        *keys,
        n.cast("bigint").alias("n"),
        (tp + fn).cast("bigint").alias("actual_readmissions"),
        (tp + fp).cast("bigint").alias("predicted_readmissions"),
        _div(tp + fn, n).alias("readmission_rate"),
        _div(tp + tn, n).alias("accuracy"),
        _div(tp, tp + fp).alias("precision"),
        _div(tp, tp + fn).alias("tpr"),
        _div(fn, tp + fn).alias("fnr"),
        _div(fp, fp + tn).alias("fpr"),
        _div(tn, fp + tn).alias("tnr"),
    )


def group_metrics(
    scored: DataFrame, group: str, label: str = "readmitted_30d", score: str = "score", threshold: float = 0.5
) -> DataFrame:
    """Confusion-matrix rates for each non-null value of ``group``."""
    y, p = F.col(label), threshold_predict(score, threshold)
    counts = scored.where(F.col(group).isNotNull()).groupBy(group).agg(*_counts(y, p))
    return rates_from_counts(counts, [group])


def fairness_report(
    scored: DataFrame,
    label: str = "readmitted_30d",
    score: str = "score",
    threshold: float = 0.5,
    dimensions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Rates per (dimension, group) for Gender, Race and Age Group in one long table.

    Absent dimensions are skipped; none present is an error.
    """
    dims = report_dimensions(scored) if dimensions is None else dict(dimensions)
    base = scored.select(F.col(label).alias("__y"), threshold_predict(score, threshold).alias("__p"), *[c.alias(f"__dim{i}") for i, c in enumerate(dims.values())])
    long = unpivot_groups(base, {d: F.col(f"__dim{i}") for i, d in enumerate(dims)}, ["__y", "__p"])
    counts = long.groupBy("dimension", "group").agg(*_counts(F.col("__y"), F.col("__p")))
    return rates_from_counts(counts, ["dimension", "group"])


def group_audit(
    scored: DataFrame,
    label: str = "readmitted_30d",
    score: str = "score",
    threshold: float = 0.5,
    min_n: int = 10,
    dimensions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Per (dimension, group_value): n, positive rate, ROC-AUC, FNR and FPR.

    Rounded to 3 places, half to even. Groups under ``min_n`` rows get only
    ``n`` and a note; an empty denominator counts as 1; AUC is null for a
    one-class group.
    """
    dims = audit_dimensions(scored) if dimensions is None else dict(dimensions)
    base = scored.select(
        F.col(label).alias("__y"),
        F.col(score).cast("double").alias("__s"),
        threshold_predict(score, threshold).alias("__p"),
        *[c.alias(f"__dim{i}") for i, c in enumerate(dims.values())],
    )
    base = written(base, "scored")
    long = unpivot_groups(base, {d: F.col(f"__dim{i}") for i, d in enumerate(dims)}, ["__y", "__s", "__p"])
    long = long.withColumnRenamed("group", "group_value")
    counts = long.groupBy("dimension", "group_value").agg(*_counts(F.col("__y"), F.col("__p")), F.avg("__y").alias("__rate"))
    auc = ranking_metrics(long, "__y", "__s", by=["dimension", "group_value"]).select(
        "dimension", "group_value", "roc_auc"
    )
    joined = counts.join(auc, on=["dimension", "group_value"], how="left")
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    big = F.col("n") >= min_n

    def metric(x: Column) -> Column:
        return F.when(big, F.bround(x, 3))

    return joined.select(
        "dimension",
        F.col("group_value").cast("string").alias("group_value"),
        F.col("n").cast("bigint").alias("n"),
        metric(F.col("__rate").cast("double")).alias("positive_rate"),
        metric(F.col("roc_auc")).alias("roc_auc"),
        metric(fn.cast("double") / F.greatest(fn + tp, F.lit(1))).alias("false_negative_rate"),
        metric(fp.cast("double") / F.greatest(fp + tn, F.lit(1))).alias("false_positive_rate"),
        F.when(~big, F.lit(SMALL_GROUP_NOTE)).alias("note"),
    )


def metric_by_subgroup(report: DataFrame, metrics: Sequence[str] | None = None) -> DataFrame:
    """One row per report row and rate-like metric, with a 'dimension: group' label.

    Metric columns default to those whose name contains one of
    ``fnr``, ``tpr``, ``fpr``, ``precision``, ``recall`` or ``rate``.
    """
    if metrics is None:
        metrics = [c for c in report.columns if any(k in c.lower() for k in METRIC_KEYWORDS)]
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return report.select(
        "dimension",
        "group",
        F.concat(F.col("dimension"), F.lit(": "), F.col("group")).alias("subgroup"),
        F.explode(pairs).alias("__m"),
    ).select("dimension", "group", "subgroup", F.col("__m.metric").alias("metric"), F.col("__m.value").alias("value"))
