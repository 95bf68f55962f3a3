"""Column expressions for the readmission dataset and its audits.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Calendar fields use the session time zone, which the jobs pin to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Text that reads as a decimal number: optional sign, digits, optional
# fraction, optional exponent. Anything else (empty, NaN, "7,2", "<5") is not.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Four age bands of the group audit: each edge opens the upper band.
AGE_BANDS = [(18, "0-17"), (40, "18-39"), (65, "40-64")]
AGE_BAND_TOP = "65+"

# Five left-closed age groups of the fairness report, edges 0, 18, 35, 50, 65, 200.
AGE_GROUP_EDGES = [0, 18, 35, 50, 65, 200]
AGE_GROUP_LABELS = ["<18", "18-34", "35-49", "50-64", "65+"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_index(ts: Column | str) -> Column:
    """Whole UTC hours since the epoch (timestamp truncated to the hour)."""
    us = F.unix_micros(_col(ts))
    return (us - F.pmod(us, F.lit(MICROS_PER_HOUR))).cast("long") / F.lit(MICROS_PER_HOUR)


def length_of_stay(start: Column | str, stop: Column | str) -> Column:
    """Hour boundaries crossed between ``start`` and ``stop``, divided by 24.

    10:59 to 11:01 is 1/24 day; 10:01 to 10:59 is 0. Null when either end is
    null; negative when ``stop`` precedes ``start``.
    """
    return ((hour_index(stop) - hour_index(start)) / F.lit(24.0)).cast("double")


def age_at(birth: Column | str, at: Column | str) -> Column:
    """Calendar-year difference: the birthday is ignored (2000-12-31 to 2018-01-01 is 18)."""
    return (F.year(_col(at)) - F.year(_col(birth))).cast("bigint")


def age_band(age: Column | str) -> Column:
    """'0-17', '18-39', '40-64' or '65+'; a null age stays null."""
    age = _col(age)
    expr = F.when(age.isNull(), F.lit(None).cast("string"))
    for upper, label in AGE_BANDS:
        expr = expr.when(age < upper, F.lit(label))
    return expr.otherwise(F.lit(AGE_BAND_TOP))


def age_group(age: Column | str) -> Column:
    """Left-closed groups '<18', '18-34', '35-49', '50-64', '65+'; null outside [0, 200)."""
    age = _col(age)
    expr = None
    for lo, hi, label in zip(AGE_GROUP_EDGES[:-1], AGE_GROUP_EDGES[1:], AGE_GROUP_LABELS):
        cond = (age >= lo) & (age < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def null_nan(x: Column | str) -> Column:
    """Turn NaN into null (Spark treats NaN as larger than every number)."""
    x = _col(x)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def parse_decimal(text: Column | str) -> Column:
    """Read exported text as a finite double; anything that is not a plain decimal gives null.

    Leading and trailing spaces are ignored. Empty text, 'NaN', infinities, a
    decimal comma ('7,2') or a prefix ('<5') give null, never NaN.
    """
    t = F.trim(_col(text).cast("string"))
    value = F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))
    return F.when(value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def truncate_to_int(x: Column | str) -> Column:
    """Truncate toward zero to an int; values outside the int range give null."""
    x = _col(x)
    return F.when((x > -2147483649.0) & (x < 2147483648.0), x.cast("int"))


def threshold_predict(score: Column | str, threshold: float = 0.5) -> Column:
    """1 when the score reaches ``threshold`` (the threshold itself gives 1), else 0; null stays null."""
    s = null_nan(score)
    return F.when(s.isNull(), F.lit(None).cast("int")).otherwise((s >= F.lit(threshold)).cast("int"))
