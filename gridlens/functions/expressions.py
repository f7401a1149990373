"""Scalar column expressions used across staging, facts and reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridlens.schemas import MEASURE


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_ending(ts: str | Column) -> Column:
    """Label an instant by the end of its hour.

    The instant is moved forward by 3599 seconds and cut down to the whole
    hour, so 01:00:00 and 01:00:00.5 stay 01:00 while 01:00:01 becomes 02:00.
    The label is rebuilt from its calendar fields as a ``timestamp_ntz``; that
    keeps it independent of the session time zone, which ``date_trunc`` is not.
    """
    shifted = col(ts) + F.expr("INTERVAL 3599 SECONDS")
    return F.make_timestamp_ntz(
        F.year(shifted), F.month(shifted), F.dayofmonth(shifted), F.hour(shifted), F.lit(0), F.lit(0)
    )


def date_parts(ts: str | Column) -> list[Column]:
    """hour, day, month and year of a wall-clock time, as int columns."""
    t = col(ts)
    return [
        F.hour(t).cast("int").alias("hour"),
        F.dayofmonth(t).cast("int").alias("day"),
        F.month(t).cast("int").alias("month"),
        F.year(t).cast("int").alias("year"),
    ]


def percent_error(actual: str | Column, forecast: str | Column) -> Column:
    """``|actual - forecast| / forecast * 100``, divided by the signed forecast.

    NULL when the forecast is zero or either side is NULL.
    """
    a = col(actual).cast("double")
    f = col(forecast).cast("double")
    return F.abs(a - f) / F.nullif(f, F.lit(0.0)) * F.lit(100.0)


def net_load(load: str | Column, *parts: str | Column) -> Column:
    """Load minus every part; NULL as soon as any of them is NULL."""
    out = col(load)
    for p in parts:
        out = out - col(p)
    return out


def renewable_output(wind: str | Column, solar: str | Column) -> Column:
    """Wind plus solar, a missing value counting as zero."""
    return F.coalesce(col(wind), F.lit(0)) + F.coalesce(col(solar), F.lit(0))


def to_measure(x: str | Column) -> Column:
    """Round to two decimals, half away from zero, as the fact stores it."""
    return col(x).cast(MEASURE)


def exact_mean(x: str | Column) -> Column:
    """Mean of the non-NULL values as a double, NULL when there are none.

    The sum is taken exactly (decimal inputs stay decimal) and divided once,
    which keeps daily means of two-decimal measures free of rounding drift.
    """
    c = col(x)
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def safe_ratio(num: Column, den: Column, scale: float = 1.0) -> Column:
    """``scale * num / den`` as a double; NULL when ``den`` is NULL or zero."""
    return F.lit(scale) * F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0)))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Exact microseconds from ``start`` to ``end`` (wall-clock, zone free)."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Hours from ``start`` to ``end`` as a double."""
    return micros_between(start, end).cast("double") / F.lit(3_600_000_000.0)


def whole_hours_between(start: str | Column, end: str | Column) -> Column:
    """Whole hours from ``start`` to ``end``, rounded down (also when negative)."""
    return F.floor(micros_between(start, end) / F.lit(3_600_000_000)).cast("bigint")

