"""Row search: keep rows where any column, rendered as text, matches a regex."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def plain_decimal(text: Column) -> Column:
    """A number's text without E notation, all digits kept; null if it isn't a finite number."""
    digits = F.regexp_replace(F.regexp_extract(text, r"^-?([0-9.]+)", 1), r"\.", "")
    # Digits before the decimal point once the exponent is applied.
    whole = F.regexp_extract(text, r"E([+-]?[0-9]+)$", 1).try_cast("int") + F.instr(F.regexp_extract(text, r"^-?([0-9.]+)", 1) , ".") - 1
    large = F.concat(F.rpad(F.substring(digits, F.lit(1), whole), whole, "0"), F.lit("."), F.substring(digits, whole + 1, F.length(digits)))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -whole), digits)
    sign = F.when(text.startswith("-"), "-").otherwise("")
    return F.when(text.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), text).when(
        text.rlike(r"^-?[0-9.]+E"), F.concat(sign, F.when(whole > 0, large).otherwise(small))
    )


def as_text(col: str, dtype: T.DataType) -> Column:
    """A column rendered as text for searching.

    Timestamps as 'yyyy-MM-dd HH:mm:ss' (session time zone, UTC in the jobs),
    dates as 'yyyy-MM-dd', numbers in plain decimal form (never E notation).
    """
    c = F.col(f"`{col}`")
    if isinstance(dtype, T.TimestampType | T.TimestampNTZType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, T.FloatType | T.DoubleType | T.DecimalType):
        plain = plain_decimal(c.cast("string"))
        return F.regexp_replace(F.regexp_replace(plain, r"(\.[0-9]*?)0+$", "$1"), r"\.$", ".0")
    return c.cast("string")


def search_rows(df: DataFrame, pattern: str | None) -> DataFrame:
    """Rows where any column's text contains a match of ``pattern``.

    Case is ignored, Unicode-aware. Null never matches; an empty pattern keeps
    every row. The test runs per row inside whole-stage codegen.
    """
    if not pattern:
        return df
    regex = "(?iu)" + pattern
    tests = [F.coalesce(as_text(f.name, f.dataType).rlike(regex), F.lit(False)) for f in df.schema.fields]
    cond = tests[0]
    for t in tests[1:]:
        cond = cond | t
    return df.where(cond)
