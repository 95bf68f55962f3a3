"""Per-patient timeline features: the 30-day readmission label and prior-year use.

Both are counts of one patient's encounters inside a time range relative to
an admission:

* prior use  = encounters of any class starting in ``[admit - 365 d, admit)``;
* readmitted = admissions starting in ``(discharge, discharge + 30 d]``, > 0.

Each count is a difference of two running counts of the patient's encounter
starts, read at the range's two ends. The running counts come from one pass of
:func:`wardline.operators.prefix.running_aggregate` over a point table holding
every encounter start plus up to four query points per admission, so no
patient's history is ever held in a single task and no pairs of encounters are
formed (an overlapping or intermediate stay cannot hide a readmission either).

Ordering at equal instants: queries for strict bounds sort before encounter
starts, queries for inclusive bounds after them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.clinical import MICROS_PER_DAY
from wardline.operators.prefix import running_aggregate

# Query point kinds.
_PRIOR_END = 0  # running count of starts strictly before admit
_PRIOR_BEGIN = 1  # ... strictly before admit - lookback
_LABEL_BEGIN = 2  # running count of admission starts at or before discharge
_LABEL_END = 3  # ... at or before discharge + window

# Tie order at one instant.
_STRICT, _SOURCE, _INCLUSIVE = 0, 1, 2


def admission_timeline(
    encounters: DataFrame,
    is_admission: Column,
    *,
    id_col: str = "Id",
    patient_col: str = "PATIENT",
    start_col: str = "START",
    stop_col: str = "STOP",
    readmit_days: int = 30,
    lookback_days: int = 365,
    with_label: bool = True,
    with_prior: bool = True,
    bucket_width_us: int = MICROS_PER_DAY,
) -> DataFrame:
    """One row per admission (rows where ``is_admission`` holds).

    Returns ``id_col``, ``patient_col``, ``readmitted_30d`` (int) when ``with_label``
    and ``encounters_prior_year`` (bigint) when ``with_prior``. Other columns of the
    admission are best joined to the result, so that they are never sorted here. An
    encounter that is in the table twice gives one row.

    A null start never counts and gives a prior count of 0; a null discharge
    gives label 0. Day lengths are exact (``days x 24 h``), not calendar-aware.
    """
    if not with_prior:
        # The label looks at admissions only; the filter reaches the file scan.
        encounters = encounters.where(is_admission)
    start = F.unix_micros(F.col(start_col))
    stop = F.unix_micros(F.col(stop_col))
    adm = F.coalesce(is_admission, F.lit(False))
    readmit_us = readmit_days * MICROS_PER_DAY
    lookback_us = lookback_days * MICROS_PER_DAY

    def point(ts: Column, tie: int, w_any: Column, w_adm: Column, kind) -> Column:
        return F.struct(
            ts.cast("long").alias("ts"),
            F.lit(tie).alias("tie"),
            w_any.cast("long").alias("w_any"),
            w_adm.cast("long").alias("w_adm"),
            F.lit(kind).cast("int").alias("kind"),
        )

    zero = F.lit(0)

    points = [
        # Every encounter start, of any class, is a source for both counts.
        F.when(start.isNotNull(), point(start, _SOURCE, F.lit(1), adm.cast("int"), None)),
        # Every admission has this point, also without a start.
        F.when(adm, point(start, _STRICT, zero, zero, _PRIOR_END)),
    ]
    if with_prior:
        points.append(
            F.when(
                adm & start.isNotNull(),
                point(start - F.lit(lookback_us), _STRICT, zero, zero, _PRIOR_BEGIN),
            )
        )
    if with_label:
        points.append(F.when(adm & stop.isNotNull(), point(stop, _INCLUSIVE, zero, zero, _LABEL_BEGIN)))
        points.append(
            F.when(
                adm & stop.isNotNull(),
                point(stop + F.lit(readmit_us), _INCLUSIVE, zero, zero, _LABEL_END),
            )
        )

    exploded = encounters.select(
        F.col(id_col).alias("__id"),
        F.col(patient_col).alias("__patient"),
        F.explode(F.filter(F.array(*points), lambda p: p.isNotNull())).alias("p"),
    ).select(
        "__id",
        "__patient",
        F.col("p.ts").alias("__ts"),
        F.col("p.tie").alias("__tie"),
        F.col("p.w_any").alias("__w_any"),
        F.col("p.w_adm").alias("__w_adm"),
        F.col("p.kind").alias("__kind"),
        F.floor(F.col("p.ts") / F.lit(bucket_width_us)).alias("__bucket"),
    )

    measures = []
    if with_prior:
        measures.append(("__c_any", "sum", F.col("__w_any")))
    if with_label:
        measures.append(("__c_adm", "sum", F.col("__w_adm")))
    running = running_aggregate(
        exploded,
        keys=["__patient"],
        bucket="__bucket",
        order=[F.col("__ts").asc_nulls_first(), F.col("__tie").asc()],
        measures=measures,
    )

    answers = running.where(F.col("__kind").isNotNull())
    kind = F.col("__kind")
    aggs = []
    if with_prior:
        aggs.append(
            F.max(F.when(kind == _PRIOR_END, F.col("__c_any"))).alias("__prior_end"),
        )
        aggs.append(F.max(F.when(kind == _PRIOR_BEGIN, F.col("__c_any"))).alias("__prior_begin"))
        aggs.append(F.max(F.when(kind == _PRIOR_END, F.col("__ts"))).alias("__start_us"))
    if with_label:
        aggs.append(F.max(F.when(kind == _LABEL_BEGIN, F.col("__c_adm"))).alias("__label_begin"))
        aggs.append(F.max(F.when(kind == _LABEL_END, F.col("__c_adm"))).alias("__label_end"))
    grouped = answers.groupBy("__id", "__patient").agg(*aggs)

    out = [F.col("__id").alias(id_col), F.col("__patient").alias(patient_col)]
    if with_label:
        readmitted = F.coalesce(F.col("__label_end") - F.col("__label_begin"), F.lit(0)) > 0
        out.append(readmitted.cast("int").alias("readmitted_30d"))
    if with_prior:
        prior = F.when(
            F.col("__start_us").isNull(), F.lit(0).cast("bigint")
        ).otherwise(F.col("__prior_end") - F.coalesce(F.col("__prior_begin"), F.lit(0)))
        out.append(prior.cast("bigint").alias("encounters_prior_year"))
    return grouped.select(*out)
