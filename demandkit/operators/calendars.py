"""Calendar frames: the product-by-day grid and its expected calendar demand.

The grid is generated per product with ``explode(sequence(...))`` rather than
a cross join, so each task expands only its own products and nothing is
broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.functions.calendar import holiday_flag, is_weekend

# Calendar demand model: level, trend per day of year, weekend and holiday lifts.
BASE_LEVEL = 20.0
TREND_PER_DAY_OF_YEAR = 0.05
WEEKEND_LIFT = 15.0
HOLIDAY_LIFT = 20.0


def calendar_grid(products: DataFrame, start: dt.date | str, days: int) -> DataFrame:
    """One row per distinct catalogue product and each day start .. start + days - 1."""
    first = F.to_date(F.lit(str(start)))
    last = F.date_add(first, days - 1)
    names = products.select("Product").where(F.col("Product").isNotNull()).distinct()
    return names.select(F.explode(F.sequence(first, last)).alias("Date"), "Product")


def with_calendar_baseline(df: DataFrame) -> DataFrame:
    """Expected demand from the calendar alone; the trend restarts every 1 January."""
    baseline = (
        F.lit(BASE_LEVEL)
        + F.lit(TREND_PER_DAY_OF_YEAR) * F.dayofyear("Date")
        + F.lit(WEEKEND_LIFT) * is_weekend("Date")
        + F.lit(HOLIDAY_LIFT) * holiday_flag("Date")
    )
    return df.withColumn("Baseline", baseline.cast("double"))


def calendar_baseline(products: DataFrame, start: dt.date | str, days: int) -> DataFrame:
    return with_calendar_baseline(calendar_grid(products, start, days))


CALENDAR_GRID_SQL = """
SELECT CAST(d AS DATE) AS Date, p.Product
FROM (SELECT DISTINCT Product FROM products WHERE Product IS NOT NULL) p,
     generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY) g(d)
"""

CALENDAR_BASELINE_SQL = f"""
SELECT Date, Product, 20.0 + 0.05 * dayofyear(Date) + CASE WHEN isodow(Date) >= 6 THEN 15.0 ELSE 0.0 END
       + CASE WHEN month(Date) = 12 AND day(Date) = 25 THEN 20.0 ELSE 0.0 END AS Baseline
FROM ({CALENDAR_GRID_SQL}) g
"""
