"""Aggregate statistics assembled from built-in aggregates with guarded division.

Spark's ``corr`` and ``regr_*`` raise on a constant input while ANSI mode is
on, so the fits here divide with ``try_divide`` instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stddev_from_moments(n: Column, s1: Column, s2: Column) -> Column:
    """Sample standard deviation from a count, a sum and a sum of squares.

    ``s1`` and ``s2`` must be exact (decimal) sums.  They are moved to the
    nearest whole number to the mean, still exactly, before anything is rounded
    to double, so large values close together lose no digits.  NULL for fewer
    than two values.
    """
    count, total, squares = n.cast("decimal(12,0)"), s1.cast("decimal(22,4)"), s2.cast("decimal(30,8)")
    near = F.round(s1.cast("double") / n).cast("decimal(7,0)")
    a = (total - count * near).cast("double")
    b = (squares - 2 * near * total + count * near * near).cast("double")
    var = (b - a * a / n) / (n - F.lit(1.0))
    return F.when(n >= 2, F.sqrt(F.greatest(var, F.lit(0.0))))


def ols_columns(y: str, x: str) -> dict[str, Column]:
    """Aggregates of an ordinary least-squares line ``y = intercept + slope * x``.

    Uses Spark's numerically stable co-moment aggregates.  The slope and
    intercept are NULL when fewer than two pairs exist or ``x`` is constant;
    ``r2`` is NULL as well when ``y`` is constant.
    """
    n = F.count(F.lit(1))
    vx = F.var_pop(x)
    vy = F.var_pop(y)
    cxy = F.covar_pop(y, x)
    slope = F.when(n >= 2, F.try_divide(cxy, F.nullif(vx, F.lit(0.0))))
    intercept = F.avg(y) - slope * F.avg(x)
    r2 = F.when(n >= 2, F.try_divide(cxy * cxy, F.nullif(vx * vy, F.lit(0.0))))
    return {"n": n, "slope": slope, "intercept": intercept, "r2": r2}


def pearson(y: str, x: str) -> Column:
    """Pearson correlation; NULL for fewer than two pairs or a constant column."""
    n = F.count(F.lit(1))
    den = F.sqrt(F.var_pop(x) * F.var_pop(y))
    return F.when(n >= 2, F.try_divide(F.covar_pop(y, x), F.nullif(den, F.lit(0.0))))
