"""Skew-safe running aggregates over ordered groups.

A running aggregate partitioned by one key (a patient, a label class, all rows)
puts a whole group into one task. When one key holds a large share of the data
that task becomes the job's straggler. Here each key is split into ordered
buckets:

1. the running aggregate is computed inside each (key, bucket);
2. per-(key, bucket) totals are aggregated (map-side partial aggregation);
3. a running aggregate over those totals gives each bucket the total of all
   earlier buckets of its key (one row per bucket, so even a hot key is small);
4. the offset is joined back on (key, bucket) and combined with the local value.

The bucket must never decrease along the ordering, e.g. a time bucket
``floor(ts / width)`` for ascending time or its negation for descending time.
Supported aggregates are associative: ``sum``, ``min`` and ``max``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGG = {"sum": F.sum, "min": F.min, "max": F.max}


def _combine(kind: str, offset: Column, local: Column) -> Column:
    if kind == "sum":
        return F.coalesce(offset, F.lit(0)) + local
    if kind == "min":
        return F.least(offset, local)
    return F.greatest(offset, local)


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[Column | str],
    measures: Sequence[tuple[str, str, Column | str]],
) -> DataFrame:
    """Add, per row, the aggregate of each measure over all rows of the same
    ``keys`` that come at or before it in (``bucket``, ``order``).

    ``measures`` are ``(output_name, kind, expression)`` with kind ``sum``,
    ``min`` or ``max``. Rows tied on the ordering are taken in an arbitrary
    order, so callers read results only where ties carry no weight.
    """
    keys = list(keys)
    part = keys + [bucket]
    exprs = [(name, kind, F.col(e) if isinstance(e, str) else e) for name, kind, e in measures]

    local_window = (
        Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = df.select(
        "*",
        *[_AGG[kind](e).over(local_window).alias(f"__local_{name}") for name, kind, e in exprs],
    )

    totals = df.groupBy(*part).agg(*[_AGG[kind](e).alias(f"__total_{name}") for name, kind, e in exprs])
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(c).alias(f"__k_{i}") for i, c in enumerate(part)],
        *[_AGG[kind](F.col(f"__total_{name}")).over(earlier).alias(f"__offset_{name}") for name, kind, _ in exprs],
    )

    # Null-safe keys, so rows with a null key still receive their offsets.
    cond = [local[c].eqNullSafe(offsets[f"__k_{i}"]) for i, c in enumerate(part)]
    joined = local.join(offsets, on=cond, how="left")
    out = joined.select(
        *df.columns,
        *[
            _combine(kind, F.col(f"__offset_{name}"), F.col(f"__local_{name}")).alias(name)
            for name, kind, _ in exprs
        ],
    )
    return out
