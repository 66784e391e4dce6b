"""Actual-versus-forecast audit: the dashboard's data work, returned as tables.

``actual_vs_forecast`` is the audit's base table; the slice, segment and error
operators narrow it to one product and a set of months. Filters on the month
key are complemented with a plain ``Date`` range so that Parquet row groups
outside the months are skipped (a filter on ``date_format`` alone cannot reach
the scan).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandkit.functions.calendar import month_key

AUDIT_COLUMNS = ["Date", "Product", "Actual", "Forecast", "Month_Year"]


def actual_vs_forecast(h: DataFrame, p: DataFrame) -> DataFrame:
    """Every history row beside every forecast of equal Date and Product (left join).

    NULL keys never match and repeated keys multiply rows. The join strategy
    is left to adaptive execution: predictions grow with history, so no side
    is forced into a broadcast.
    """
    actuals = h.select("Date", "Product", F.col("Units_Sold").alias("Actual"))
    forecasts = p.select("Date", "Product", F.col("Predicted_Units").alias("Forecast")).where(
        F.col("Date").isNotNull() & F.col("Product").isNotNull()
    )
    joined = actuals.join(forecasts, ["Date", "Product"], "left")
    return joined.select("Date", "Product", "Actual", "Forecast", month_key("Date").alias("Month_Year"))


ACTUAL_VS_FORECAST_SQL = """
SELECT h.Date, h.Product, h.Units_Sold AS Actual, p.Predicted_Units AS Forecast,
       strftime(h.Date, '%Y-%m') AS Month_Year
FROM demand_history h LEFT JOIN demand_predictions p ON h.Date = p.Date AND h.Product = p.Product
"""


def available_products(h: DataFrame) -> DataFrame:
    """Distinct products the audit can be filtered on, by code point (NULL first).

    The audit keeps every history row (left join), so its products are the
    history's; reading them from history avoids the join entirely.
    """
    return h.select("Product").distinct().orderBy(F.col("Product").asc_nulls_first())


AVAILABLE_PRODUCTS_SQL = """
SELECT DISTINCT Product FROM demand_history ORDER BY Product NULLS FIRST
"""


def available_months(h: DataFrame) -> DataFrame:
    """Distinct year-months of the audit (those of history), ascending."""
    return h.select(month_key("Date").alias("Month_Year")).distinct().orderBy("Month_Year")


AVAILABLE_MONTHS_SQL = """
SELECT DISTINCT strftime(Date, '%Y-%m') AS Month_Year FROM demand_history ORDER BY 1
"""


def _month_bounds(months: Sequence[str]):
    starts = sorted(months)
    lo = F.to_date(F.lit(starts[0] + "-01"))
    hi = F.last_day(F.to_date(F.lit(starts[-1] + "-01")))
    return lo, hi


def audit_slice(h: DataFrame, p: DataFrame, product: str,
                months: Sequence[str] | None = None) -> DataFrame:
    """One product's audit rows in the chosen months, by date.

    ``months=None`` means the latest month of the whole audit table (any
    product); an empty list selects nothing.
    """
    if months is not None and len(months) == 0:
        return actual_vs_forecast(h, p).limit(0)
    hp = h.where(F.col("Product") == F.lit(product))
    pp = p.where(F.col("Product") == F.lit(product))
    if months is None:
        latest = h.select(month_key(F.max("Date"))).scalar()
        av = actual_vs_forecast(hp, pp).where(F.col("Month_Year") == latest)
    else:
        lo, hi = _month_bounds(months)
        hp = hp.where(F.col("Date").between(lo, hi))
        pp = pp.where(F.col("Date").between(lo, hi))
        av = actual_vs_forecast(hp, pp).where(F.col("Month_Year").isin(list(months)))
    return av.orderBy("Date")


def audit_slice_sql(product: str, months: Sequence[str]) -> str:
    quoted = ", ".join("'" + m.replace("'", "''") + "'" for m in months)
    return f"""
SELECT * FROM ({ACTUAL_VS_FORECAST_SQL}) a
WHERE Product = '{product.replace("'", "''")}' AND Month_Year IN ({quoted})
ORDER BY Date
"""


def audit_segments(slice_df: DataFrame, fraction: float = 0.8) -> DataFrame:
    """Split a slice by position: the first floor(fraction * n) rows are Training, the rest Validation.

    Rows are ordered by Date, Actual, Forecast (NULL first). Training rows
    show Actual, Validation rows show Forecast, and every row carries the
    Date of the first Validation row. The window is partitioned by product,
    so each product's slice is numbered in its own task.
    """
    order = [F.col("Date").asc_nulls_first(), F.col("Actual").asc_nulls_first(), F.col("Forecast").asc_nulls_first()]
    w = Window.partitionBy("Product").orderBy(*order)
    whole = Window.partitionBy("Product")
    numbered = slice_df.select(
        "*",
        F.row_number().over(w).alias("__rn"),
        F.count(F.lit(1)).over(whole).alias("__n"),
    ).withColumn("__cut", F.floor(F.col("__n") * F.lit(fraction)))
    validation = F.col("__rn") > F.col("__cut")
    segmented = numbered.select(
        "*",
        F.min(F.when(validation, F.col("Date"))).over(whole).alias("Cutoff_Date"),
    )
    return segmented.select(
        "Date",
        F.when(validation, F.lit("Validation")).otherwise(F.lit("Training")).alias("Segment"),
        F.when(validation, F.col("Forecast")).otherwise(F.col("Actual")).alias("Value"),
        "Cutoff_Date",
    )


def audit_segments_sql(product: str, months: Sequence[str]) -> str:
    return f"""
WITH s AS (SELECT *, row_number() OVER (ORDER BY Date NULLS FIRST, Actual NULLS FIRST, Forecast NULLS FIRST) AS rn,
                  count(*) OVER () AS n FROM ({audit_slice_sql(product, months)}) x),
     c AS (SELECT *, rn > CAST(floor(n * 0.8) AS BIGINT) AS val FROM s)
SELECT Date, CASE WHEN val THEN 'Validation' ELSE 'Training' END AS Segment,
       CASE WHEN val THEN Forecast ELSE Actual END AS Value,
       (SELECT min(Date) FROM c WHERE val) AS Cutoff_Date
FROM c
"""


def audit_mae(slice_df: DataFrame) -> DataFrame:
    """Mean absolute error over slice rows holding both values, with their count; NULL when none."""
    both = F.col("Actual").isNotNull() & F.col("Forecast").isNotNull()
    err = F.abs(F.col("Actual").cast("double") - F.col("Forecast").cast("double"))
    return slice_df.agg(
        F.count_if(both).alias("Pairs"),
        F.avg(F.when(both, err)).alias("MAE"),
    )


def audit_mae_sql(product: str, months: Sequence[str]) -> str:
    return f"""
SELECT count(*) FILTER (WHERE Actual IS NOT NULL AND Forecast IS NOT NULL) AS Pairs,
       avg(abs(CAST(Actual AS DOUBLE) - Forecast)) AS MAE
FROM ({audit_slice_sql(product, months)}) x
"""


def _error_columns() -> list:
    both = F.col("Actual").isNotNull() & F.col("Forecast").isNotNull()
    diff = F.col("Actual").cast("double") - F.col("Forecast").cast("double")
    return [
        F.count_if(both).alias("Pairs"),
        F.avg(F.abs(diff)).alias("MAE"),
        F.avg(diff).alias("Bias"),
    ]


def forecast_accuracy_by_product(audit: DataFrame) -> DataFrame:
    return audit.where(F.col("Product").isNotNull()).groupBy("Product").agg(*_error_columns())


FORECAST_ACCURACY_BY_PRODUCT_SQL = f"""
SELECT Product, count(*) FILTER (WHERE Actual IS NOT NULL AND Forecast IS NOT NULL) AS Pairs,
       avg(abs(CAST(Actual AS DOUBLE) - Forecast)) AS MAE, avg(CAST(Actual AS DOUBLE) - Forecast) AS Bias
FROM ({ACTUAL_VS_FORECAST_SQL}) a WHERE Product IS NOT NULL GROUP BY Product
"""


def forecast_accuracy_by_month(audit: DataFrame) -> DataFrame:
    return audit.groupBy("Month_Year").agg(*_error_columns())


FORECAST_ACCURACY_BY_MONTH_SQL = f"""
SELECT Month_Year, count(*) FILTER (WHERE Actual IS NOT NULL AND Forecast IS NOT NULL) AS Pairs,
       avg(abs(CAST(Actual AS DOUBLE) - Forecast)) AS MAE, avg(CAST(Actual AS DOUBLE) - Forecast) AS Bias
FROM ({ACTUAL_VS_FORECAST_SQL}) a GROUP BY Month_Year
"""


def forecast_audit_report(audit: DataFrame, fraction: float = 0.8) -> DataFrame:
    """For every (product, month) slice: rows, pairs, MAE and the dashboard's validation cutoff.

    One shuffle on (Product, Month_Year); each window partition is one
    product-month, bounded by the days of a month times repeated keys.
    """
    a = audit.where(F.col("Product").isNotNull())
    keys = ["Product", "Month_Year"]
    order = [F.col("Date").asc_nulls_first(), F.col("Actual").asc_nulls_first(), F.col("Forecast").asc_nulls_first()]
    numbered = a.select(
        "*",
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).alias("__rn"),
        F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("__n"),
    )
    both = F.col("Actual").isNotNull() & F.col("Forecast").isNotNull()
    err = F.abs(F.col("Actual").cast("double") - F.col("Forecast").cast("double"))
    validation = F.col("__rn") > F.floor(F.col("__n") * F.lit(fraction))
    return numbered.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("Rows"),
        F.count_if(both).alias("Pairs"),
        F.avg(F.when(both, err)).alias("MAE"),
        F.min(F.when(validation, F.col("Date"))).alias("Cutoff_Date"),
    )


FORECAST_AUDIT_REPORT_SQL = f"""
WITH a AS (SELECT *, row_number() OVER (PARTITION BY Product, Month_Year
                        ORDER BY Date NULLS FIRST, Actual NULLS FIRST, Forecast NULLS FIRST) AS rn,
                  count(*) OVER (PARTITION BY Product, Month_Year) AS n
           FROM ({ACTUAL_VS_FORECAST_SQL}) x WHERE Product IS NOT NULL)
SELECT Product, Month_Year, count(*) AS Rows,
       count(*) FILTER (WHERE Actual IS NOT NULL AND Forecast IS NOT NULL) AS Pairs,
       avg(abs(CAST(Actual AS DOUBLE) - Forecast)) AS MAE,
       min(Date) FILTER (WHERE rn > floor(n * 0.8)) AS Cutoff_Date
FROM a GROUP BY Product, Month_Year
"""


def forecast_coverage_by_product(h: DataFrame, p: DataFrame) -> DataFrame:
    """Share of each product's history days that carry at least one stored forecast.

    Both sides are reduced to distinct (Date, Product) keys first (partial
    aggregates), so repeated rows and repeated forecasts count once and the
    join moves one row per key.
    """
    days = h.where(F.col("Product").isNotNull()).select("Date", "Product").distinct()
    forecast_days = (
        p.where(F.col("Date").isNotNull() & F.col("Product").isNotNull())
        .select("Date", "Product").distinct().withColumn("__f", F.lit(True))
    )
    flagged = days.join(forecast_days, ["Date", "Product"], "left")
    return flagged.groupBy("Product").agg(
        F.count(F.lit(1)).alias("History_Days"),
        F.count_if(F.col("__f").isNotNull()).alias("Forecast_Days"),
    ).withColumn("Coverage", F.col("Forecast_Days") / F.col("History_Days"))


FORECAST_COVERAGE_BY_PRODUCT_SQL = """
WITH d AS (SELECT DISTINCT Date, Product FROM demand_history WHERE Product IS NOT NULL),
     f AS (SELECT DISTINCT Date, Product FROM demand_predictions WHERE Date IS NOT NULL AND Product IS NOT NULL)
SELECT d.Product, count(*) AS History_Days, count(f.Date) AS Forecast_Days,
       count(f.Date) / count(*) AS Coverage
FROM d LEFT JOIN f ON d.Date = f.Date AND d.Product = f.Product GROUP BY d.Product
"""
