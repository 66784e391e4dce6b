"""Aggregate expressions with the demand store's numeric rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trunc_div(numerator: Column, denominator: Column) -> Column:
    """Integral division truncated toward zero; NULL when the denominator is 0 or NULL."""
    return F.call_function("div", numerator.cast("long"), F.nullif(denominator.cast("long"), F.lit(0)))


def int_mean(col: Column | str) -> Column:
    """Integer average: sum of the non-NULL values divided by their count, truncated toward zero.

    This is how the demand store averages an INT column (8/3 gives 2, -8/3
    gives -2). NULL when there is no non-NULL value. The sum is exact BIGINT,
    and both parts are partial aggregates, so Spark combines them map-side.
    """
    c = _col(col)
    return trunc_div(F.sum(c.cast("long")), F.count(c)).cast("int")


def mean_or_null(col: Column | str) -> Column:
    """Floating-point mean of the non-NULL values; NULL when none."""
    return F.avg(_col(col).cast("double"))
