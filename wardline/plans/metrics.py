"""Exact evaluation of scores against a 0/1 label, overall or per group.

Everything starts from the score curve: per distinct score (highest first)
the positives and negatives scoring exactly that, and their running sums ``tp``
and ``fp``. From it:

* ROC-AUC = sum of ``neg * (tp - pos / 2)`` / (P * N)   (ties count half);
* average precision = sum of ``pos * tp / (tp + fp)`` / P (step-wise, not a
  trapezoid).

The curve is one grouped count (partial aggregation first) followed by a
running sum. The running sum is cut into score-range buckets whose boundaries
come from an approximate quantile sketch of the distinct scores, so a single
group (the whole table, or one large class) is never summed inside one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.clinical import null_nan, threshold_predict
from wardline.operators.prefix import running_aggregate
from wardline.session import written

REPORT_LABELS = ["0", "1", "accuracy", "macro avg", "weighted avg"]


def score_buckets(df: DataFrame, score: str, buckets: int) -> DataFrame:
    """Add ``__bucket``: non-decreasing as the score falls (score-range buckets)."""
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.agg(F.percentile_approx(score, probs, 10 * buckets).alias("q")).first()["q"] or []
    splits = [float("-inf")] + sorted({float(c) for c in cuts}) + [float("inf")]
    if len(splits) < 3:
        return df.withColumn("__bucket", F.lit(0))
    bucketed = Bucketizer(splits=splits, inputCol=score, outputCol="__bidx", handleInvalid="keep").transform(df)
    return bucketed.withColumn("__bucket", (-F.col("__bidx")).cast("int")).drop("__bidx")


def score_curve(
    scored: DataFrame,
    label: str = "readmitted_30d",
    score: str = "score",
    by: Sequence[str] = (),
    buckets: int = 256,
) -> DataFrame:
    """Per group and distinct score: pos, neg, tp, fp (running, score descending).

    Rows with a null (or NaN) score or label are left out.
    """
    by = list(by)
    clean = scored.select(*by, null_nan(F.col(score).cast("double")).alias("__s"), F.col(label).cast("int").alias("__y"))
    clean = clean.where(F.col("__s").isNotNull() & F.col("__y").isNotNull())
    per_score = clean.groupBy(*by, "__s").agg(
        F.count_if(F.col("__y") == 1).cast("long").alias("pos"),
        F.count_if(F.col("__y") != 1).cast("long").alias("neg"),
    )
    # Read three times below: for the bucket limits, the running counts and their offsets.
    per_score = written(per_score, "score-counts")
    with_bucket = score_buckets(per_score, "__s", buckets)
    key = by if by else ["__all"]
    if not by:
        with_bucket = with_bucket.withColumn("__all", F.lit(0))
    curve = running_aggregate(
        with_bucket,
        keys=key,
        bucket="__bucket",
        order=[F.col("__s").desc()],
        measures=[("tp", "sum", F.col("pos")), ("fp", "sum", F.col("neg"))],
    )
    return curve.select(*by, F.col("__s").alias("score"), "pos", "neg", "tp", "fp")


def _ratio(num, den):
    """num / den as double; null when the denominator is 0 or null."""
    return F.try_divide(num.cast("double"), F.nullif(den, F.lit(0)).cast("double"))


def _ratio0(num, den):
    """num / den as double; 0 when undefined."""
    return F.coalesce(_ratio(num, den), F.lit(0.0))


def curve_points(
    scored: DataFrame, label: str = "readmitted_30d", score: str = "score", by: Sequence[str] = ()
) -> DataFrame:
    """ROC and precision-recall points at every distinct score threshold."""
    by = list(by)
    curve = score_curve(scored, label, score, by)
    if by:
        totals = curve.groupBy(*by).agg(F.sum("pos").alias("__P"), F.sum("neg").alias("__N"))
        curve = curve.join(totals, on=by, how="inner")
    else:
        totals = curve.agg(F.sum("pos").alias("__P"), F.sum("neg").alias("__N"))
        # One row of two totals: broadcasting it is always safe.
        curve = curve.join(F.broadcast(totals), how="inner")
    return curve.select(
        *by,
        F.col("score").alias("threshold"),
        F.col("tp").cast("bigint").alias("tp"),
        F.col("fp").cast("bigint").alias("fp"),
        _ratio(F.col("tp"), F.col("__P")).alias("tpr"),
        _ratio(F.col("fp"), F.col("__N")).alias("fpr"),
        _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
    )


def ranking_metrics(
    scored: DataFrame, label: str = "readmitted_30d", score: str = "score", by: Sequence[str] = ()
) -> DataFrame:
    """Per group: positives, negatives, exact ROC-AUC and average precision.

    AUC is null when a class is absent; AP is null without positives.
    """
    by = list(by)
    curve = score_curve(scored, label, score, by)
    g = curve.groupBy(*by).agg(
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
        F.sum(F.col("neg").cast("double") * (F.col("tp") - F.col("pos") / 2.0)).alias("__auc_num"),
        F.sum(F.col("pos").cast("double") * F.col("tp") / (F.col("tp") + F.col("fp"))).alias("__ap_num"),
    )
    return g.select(
        *by,
        F.col("P").cast("bigint").alias("positives"),
        F.col("N").cast("bigint").alias("negatives"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("__auc_num") / (F.col("P").cast("double") * F.col("N"))).alias("roc_auc"),
        F.when(F.col("P") > 0, F.col("__ap_num") / F.col("P")).alias("average_precision"),
    )


def roc_auc(scored: DataFrame, label: str = "readmitted_30d", score: str = "score", by: Sequence[str] = ()) -> DataFrame:
    """Exact ROC-AUC (ties half) with class counts, overall or per group.

    Groups come from the scored rows, so a group with a single class (or
    only null scores) still appears, with a null AUC.
    """
    by = list(by)
    scored = written(scored.select(*by, label, score), "scored")
    m = ranking_metrics(scored, label, score, by).select(*by, "roc_auc")
    if not by:
        counts = scored.agg(
            F.count_if(F.col(label) == 1).cast("bigint").alias("positives"),
            F.count_if(F.col(label) == 0).cast("bigint").alias("negatives"),
        )
        return counts.join(m, how="left") if m is not None else counts
    counts = scored.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_if(F.col(label) == 1).cast("bigint").alias("positives"),
    )
    return counts.join(m, on=[counts[c].eqNullSafe(m[c]) for c in by], how="left").select(
        *[counts[c] for c in by], "n", "positives", "roc_auc"
    )


def average_precision(scored: DataFrame, label: str = "readmitted_30d", score: str = "score") -> DataFrame:
    """Step-wise average precision and its baseline (the positive rate)."""
    scored = written(scored.select(label, score), "scored")
    m = ranking_metrics(scored, label, score)
    base = scored.agg(
        F.try_divide(
            F.count_if(F.col(label) == 1).cast("double"), F.nullif(F.count(F.lit(1)), F.lit(0)).cast("double")
        ).alias("baseline")
    )
    return m.select("average_precision").join(base, how="inner")


def confusion_counts(
    scored: DataFrame,
    label: str = "readmitted_30d",
    prediction: str = "predicted",
    by: Sequence[str] = (),
    with_total: bool = False,
) -> DataFrame:
    """tn, fp, fn, tp per group (all four always present, zero when empty).

    With ``with_total`` a row with null group keys covers all rows together.
    """
    by = list(by)
    y, p = F.col(label), F.col(prediction)
    aggs = [
        F.count_if((y == 0) & (p == 0)).cast("bigint").alias("tn"),
        F.count_if((y == 0) & (p == 1)).cast("bigint").alias("fp"),
        F.count_if((y == 1) & (p == 0)).cast("bigint").alias("fn"),
        F.count_if((y == 1) & (p == 1)).cast("bigint").alias("tp"),
    ]
    if not by:
        return scored.agg(*aggs)
    known = F.lit(True)
    for c in by:
        known &= F.col(c).isNotNull()
    if not with_total:
        return scored.where(known).groupBy(*by).agg(*aggs)
    sets = scored.groupingSets([[F.col(c) for c in by], []], *by).agg(*aggs, F.grouping_id().alias("__gid"))
    return sets.where((F.col("__gid") != 0) | known).drop("__gid")


def classification_report(
    scored: DataFrame, label: str = "readmitted_30d", score: str = "score", threshold: float = 0.5
) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted averages.

    An undefined ratio is 0.
    """
    cm = confusion_counts(scored.withColumn("__pred", threshold_predict(score, threshold)), label, "__pred")
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    p1, r1 = _ratio0(tp, tp + fp), _ratio0(tp, tp + fn)
    p0, r0 = _ratio0(tn, tn + fn), _ratio0(tn, tn + fp)

    def f1(p, r):
        return F.coalesce(F.try_divide(2 * p * r, F.nullif(p + r, F.lit(0.0))), F.lit(0.0))

    n = tn + fp + fn + tp
    stats = cm.select(
        p0.alias("p0"), r0.alias("r0"), f1(p0, r0).alias("f0"), (tn + fp).alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1(p1, r1).alias("f1"), (fn + tp).alias("s1"),
        _ratio0(tp + tn, n).alias("acc"), n.alias("n"),
    )
    c = F.col

    def weighted(a, b):
        return _ratio0(c(a) * c("s0") + c(b) * c("s1"), c("n"))

    def row(name, precision, recall, f1_score, support):
        return F.struct(
            F.lit(name).alias("label"),
            precision.cast("double").alias("precision"),
            recall.cast("double").alias("recall"),
            f1_score.cast("double").alias("f1_score"),
            support.cast("bigint").alias("support"),
        )

    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", c("p0"), c("r0"), c("f0"), c("s0")),
        row("1", c("p1"), c("r1"), c("f1"), c("s1")),
        row("accuracy", none, none, c("acc"), c("n")),
        row("macro avg", (c("p0") + c("p1")) / 2, (c("r0") + c("r1")) / 2, (c("f0") + c("f1")) / 2, c("n")),
        row("weighted avg", weighted("p0", "p1"), weighted("r0", "r1"), weighted("f0", "f1"), c("n")),
    )
    return stats.select(F.explode(rows).alias("r")).select("r.*")


def model_comparison(
    scored: DataFrame,
    baseline: str,
    model: str = "model",
    label: str = "readmitted_30d",
    score: str = "score",
) -> DataFrame:
    """ROC-AUC and average precision per model, gains over ``baseline``, best model marked.

    ``scored`` is long: one row per (model, scored row). The best model has the
    highest ROC-AUC, ties to the name first in ascending order.
    """
    m = ranking_metrics(scored, label, score, by=[model]).select(
        F.col(model).alias("model"), "roc_auc", F.col("average_precision").alias("pr_auc")
    )
    base = m.where(F.col("model") == baseline).select(
        F.col("roc_auc").alias("__b_auc"), F.col("pr_auc").alias("__b_ap")
    )
    rank = Window.orderBy(F.col("roc_auc").desc_nulls_last(), F.col("model").asc())
    # The metrics table has one row per model, so this unpartitioned window is tiny.
    return (
        m.join(F.broadcast(base), how="left")
        .select(
            "model",
            "roc_auc",
            "pr_auc",
            (F.col("roc_auc") - F.col("__b_auc")).alias("roc_auc_gain"),
            (F.col("pr_auc") - F.col("__b_ap")).alias("pr_auc_gain"),
            (F.row_number().over(rank) == 1).alias("is_best"),
        )
    )


def attach_scores(rows: DataFrame, scores: DataFrame, key: str = "encounter_id", score: str = "score") -> DataFrame:
    """Line scores up with rows by key (never by position); a row without a score gets null."""
    s = scores.select(F.col(key).alias("__k"), F.col(score).alias(score))
    return rows.join(s, rows[key] == s["__k"], "left").drop("__k")
