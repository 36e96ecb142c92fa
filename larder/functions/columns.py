"""Column expressions shared by the inventory operators and reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Date layouts accepted in exports: month/day/year with one- or two-digit
# month and day, ISO dates, and ISO date-times.
DATE_FORMATS = ("M/d/yyyy", "yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss")

# An optional sign, digits with at most one decimal point, an optional exponent.
NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Shelf-life and expiry labels, spelled as the reports publish them.
LABEL_30 = "30 days"
LABEL_60 = "30 - 60 days"
LABEL_LONG = "> 60 days"
LABEL_EXPIRED = "expired"

# Order-versus-expiry labels, spelled (and cased) as published.
ORDER_BEFORE = "Order Before Expiration"
ORDER_AFTER = "Order after Expiration"
ORDER_ON = "order on Expiration Date"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column, dtype: T.DataType | None = None) -> Column:
    """True where a value is absent: null, or NaN for floating columns."""
    c = col(c)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def days(n: int) -> Column:
    """A day-time interval of ``n`` whole days."""
    return F.make_dt_interval(F.lit(n))


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end``, truncated toward zero, as int.

    Minus 36 hours is -1 day, plus 36 hours is 1 day.
    """
    return F.timestamp_diff("DAY", col(start), col(end)).cast("int")


def span_label(start: str | Column, end: str | Column) -> Column:
    """Label the exact span ``end - start`` into the shelf-life buckets.

    [0, 30) days is '30 days', [30, 60) days is '30 - 60 days'; negative
    spans, 60 days or more, and unknown spans are '> 60 days'.
    """
    start, end = col(start), col(end)
    return (
        F.when(end < start, F.lit(LABEL_LONG))
        .when(end < start + days(30), F.lit(LABEL_30))
        .when(end < start + days(60), F.lit(LABEL_60))
        .otherwise(F.lit(LABEL_LONG))
    )


def remaining_label(as_of: Column, expiry: str | Column) -> Column:
    """Label the time left until ``expiry`` at ``as_of``.

    Negative is 'expired'; otherwise the same buckets as ``span_label``.
    """
    expiry = col(expiry)
    return (
        F.when(expiry < as_of, F.lit(LABEL_EXPIRED))
        .when(expiry < as_of + days(30), F.lit(LABEL_30))
        .when(expiry < as_of + days(60), F.lit(LABEL_60))
        .otherwise(F.lit(LABEL_LONG))
    )


def order_expiry_label(last_order: str | Column, expiry: str | Column) -> Column:
    """Whether the last order came before, on, or after expiry."""
    last_order, expiry = col(last_order), col(expiry)
    return (
        F.when(last_order < expiry, F.lit(ORDER_BEFORE))
        .when(last_order > expiry, F.lit(ORDER_AFTER))
        .otherwise(F.lit(ORDER_ON))
    )


def pct(part: str | Column, whole: str | Column) -> Column:
    """``100 * part / whole`` rounded half away from zero to two places.

    Computed in decimal so that 23 of 160 gives 14.38 (a double gives
    14.37); the quotient carries 14 decimal places, exact enough for any
    whole count below 10**12. Null when ``whole`` is zero.
    """
    num = col(part).cast("decimal(20,0)") * F.lit(100)
    den = col(whole).cast("decimal(20,0)")
    return F.round(F.try_divide(num, den), 2).cast("double")


def exact_mean_2dp(total: str | Column, count: str | Column) -> Column:
    """``total / count`` rounded half away from zero to two places.

    Divides a decimal sum by the count instead of averaging decimals,
    which would round twice (1/201 must give 0.00, not 0.01).
    """
    num = col(total).cast("decimal(20,0)")
    den = col(count).cast("decimal(20,0)")
    return F.round(F.try_divide(num, den), 2).cast("double")


def parse_timestamp(c: str | Column, formats: Iterable[str] = DATE_FORMATS) -> Column:
    """Parse text into a zone-less timestamp, trying each format in turn.

    Text that fits no format, impossible dates and nulls give null; the
    parse never fails the job even with ANSI mode on. Each format is only
    applied where its lenient probe succeeds, so the strict parser never
    sees bad text.
    """
    c = col(c)
    attempts = [
        F.when(F.try_to_timestamp(c, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(c, F.lit(fmt)))
        for fmt in formats
    ]
    return F.coalesce(*attempts)


def is_number(c: str | Column) -> Column:
    """True where text is a number; white space around it is ignored."""
    return col(c).rlike(rf"\A\s*{NUMBER}\s*\z")


def to_number(c: str | Column) -> Column:
    """Text as a double, null where it isn't a number."""
    c = col(c)
    return F.when(is_number(c), F.regexp_replace(c, r"\s", "").try_cast("double"))
