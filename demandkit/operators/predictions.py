"""Reports and integrity checks over the stored predictions.

The predictions table holds forecast rows keyed by surrogate ``Prediction_ID``;
(Date, Product) is not enforced unique, which is exactly what several checks
here look for. ``*_SQL`` constants state the same results in DuckDB SQL over
views ``demand_predictions`` and ``demand_history``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.functions.stats import int_mean
from demandkit.schemas import PREDICTION_COLUMNS



def _pred_sum() -> F.Column:
    return F.sum(F.col("Predicted_Units").cast("long"))


def with_execution_date(df: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Stamp every row with one ``Execution_Date`` (TIMESTAMP_NTZ, UTC): ``at``, or the time of this call.

    The value is a literal fixed when the plan is built, so every row of a
    run carries the same stamp however the write is split into tasks.
    """
    stamp = (at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).isoformat(sep=" ")
    return df.withColumn("Execution_Date", F.lit(stamp).cast("timestamp_ntz"))


def preview_predictions(p: DataFrame, k: int = 10) -> DataFrame:
    """The k rows with the smallest Prediction_ID (a top-k, not a full sort)."""
    return p.orderBy("Prediction_ID").limit(k)


PREVIEW_PREDICTIONS_SQL = "SELECT * FROM demand_predictions ORDER BY Prediction_ID LIMIT 10"


def forecast_range(p: DataFrame) -> DataFrame:
    return p.agg(F.min("Date").alias("Forecast_Start"), F.max("Date").alias("Forecast_End"))


FORECAST_RANGE_SQL = "SELECT min(Date) AS Forecast_Start, max(Date) AS Forecast_End FROM demand_predictions"


def prediction_counts(p: DataFrame) -> DataFrame:
    return p.groupBy("Product").agg(F.count(F.lit(1)).alias("Prediction_Count"))


PREDICTION_COUNTS_SQL = "SELECT Product, count(*) AS Prediction_Count FROM demand_predictions GROUP BY Product"


def predicted_volume(p: DataFrame) -> DataFrame:
    return p.groupBy("Product").agg(_pred_sum().alias("Total_Predicted_Units")).orderBy(
        F.col("Total_Predicted_Units").desc()
    )


PREDICTED_VOLUME_SQL = """
SELECT Product, CAST(sum(Predicted_Units) AS BIGINT) AS Total_Predicted_Units
FROM demand_predictions GROUP BY Product ORDER BY Total_Predicted_Units DESC
"""


def product_forecast(p: DataFrame, product: str) -> DataFrame:
    """One product's forecast series by date; the equality filter reaches the Parquet scan."""
    return p.where(F.col("Product") == F.lit(product)).select("Date", "Predicted_Units").orderBy(
        F.col("Date").asc_nulls_first()
    )


PRODUCT_FORECAST_SQL = """
SELECT Date, Predicted_Units FROM demand_predictions
WHERE Product = 'Kestrune Insulated Bottle 750 ml' ORDER BY Date NULLS FIRST
"""


def duplicate_predictions(p: DataFrame) -> DataFrame:
    return (
        p.groupBy("Date", "Product")
        .agg(F.count(F.lit(1)).alias("Occurrences"))
        .where(F.col("Occurrences") > 1)
    )


DUPLICATE_PREDICTIONS_SQL = """
SELECT Date, Product, count(*) AS Occurrences FROM demand_predictions
GROUP BY Date, Product HAVING count(*) > 1
"""


def invalid_predictions(p: DataFrame) -> DataFrame:
    """Rows forecasting zero or fewer units; NULL forecasts are not flagged."""
    return p.where(F.col("Predicted_Units") <= 0).select(*PREDICTION_COLUMNS)


INVALID_PREDICTIONS_SQL = "SELECT * FROM demand_predictions WHERE Predicted_Units <= 0"


def last_execution(p: DataFrame) -> DataFrame:
    return p.agg(F.max("Execution_Date").alias("Last_Execution_Timestamp"))


LAST_EXECUTION_SQL = "SELECT max(Execution_Date) AS Last_Execution_Timestamp FROM demand_predictions"


def daily_forecast_totals(p: DataFrame) -> DataFrame:
    return p.groupBy("Date").agg(_pred_sum().alias("Daily_Total_Forecast")).orderBy(
        F.col("Date").asc_nulls_first()
    )


DAILY_FORECAST_TOTALS_SQL = """
SELECT Date, CAST(sum(Predicted_Units) AS BIGINT) AS Daily_Total_Forecast
FROM demand_predictions GROUP BY Date ORDER BY Date NULLS FIRST
"""


def forecast_distribution(p: DataFrame) -> DataFrame:
    return p.groupBy("Product").agg(
        int_mean("Predicted_Units").alias("Avg_Forecasted_Units"),
        F.stddev_samp(F.col("Predicted_Units").cast("double")).alias("Forecast_Volatility"),
    )


FORECAST_DISTRIBUTION_SQL = """
SELECT Product, CAST(sum(Predicted_Units) // count(Predicted_Units) AS INTEGER) AS Avg_Forecasted_Units,
       stddev_samp(CAST(Predicted_Units AS DOUBLE)) AS Forecast_Volatility
FROM demand_predictions GROUP BY Product
"""


def horizon_by_product(p: DataFrame) -> DataFrame:
    return p.groupBy("Product").agg(F.min("Date").alias("Horizon_Start"), F.max("Date").alias("Horizon_End"))


HORIZON_BY_PRODUCT_SQL = """
SELECT Product, min(Date) AS Horizon_Start, max(Date) AS Horizon_End FROM demand_predictions GROUP BY Product
"""


def incomplete_forecast_dates(p: DataFrame) -> DataFrame:
    """Dates carrying fewer non-NULL product rows than the table has distinct products.

    The distinct-product count is an uncorrelated scalar subquery: Spark runs
    it once and inlines the value, so there is no join at all.
    """
    n_products = p.select(F.count_distinct("Product")).scalar()
    return (
        p.groupBy("Date")
        .agg(F.count("Product").alias("Product_Count"))
        .where(F.col("Product_Count") < n_products)
        .orderBy(F.col("Date").asc_nulls_first())
    )


INCOMPLETE_FORECAST_DATES_SQL = """
SELECT Date, count(Product) AS Product_Count FROM demand_predictions GROUP BY Date
HAVING count(Product) < (SELECT count(DISTINCT Product) FROM demand_predictions)
ORDER BY Date NULLS FIRST
"""


def forecast_variance(h: DataFrame, p: DataFrame) -> DataFrame:
    """Inner equi-join of actuals and forecasts; repeated keys multiply, NULL keys never match."""
    pairs = h.select("Date", "Product", F.col("Units_Sold").alias("Actual_Value")).join(
        p.select("Date", "Product", F.col("Predicted_Units").alias("Forecast_Value")),
        ["Date", "Product"],
        "inner",
    )
    return pairs.select(
        "Date", "Product", "Actual_Value", "Forecast_Value",
        (F.col("Actual_Value") - F.col("Forecast_Value")).alias("Variance"),
    ).orderBy(F.col("Date").desc())


FORECAST_VARIANCE_SQL = """
SELECT h.Date, h.Product, h.Units_Sold AS Actual_Value, p.Predicted_Units AS Forecast_Value,
       h.Units_Sold - p.Predicted_Units AS Variance
FROM demand_history h JOIN demand_predictions p ON h.Date = p.Date AND h.Product = p.Product
ORDER BY h.Date DESC
"""


def orphan_predictions(p: DataFrame, h: DataFrame) -> DataFrame:
    """Predictions with no history row of equal Date and Product (NULL keys never match)."""
    keys = h.select("Date", "Product").where(F.col("Date").isNotNull() & F.col("Product").isNotNull())
    return p.join(keys, ["Date", "Product"], "left_anti").select(*PREDICTION_COLUMNS)


ORPHAN_PREDICTIONS_SQL = """
SELECT p.* FROM demand_predictions p
WHERE NOT EXISTS (SELECT 1 FROM demand_history h WHERE h.Date = p.Date AND h.Product = p.Product)
"""


def clamp_predictions(p: DataFrame, floor: int = 0) -> DataFrame:
    """Raise forecasts below ``floor`` to it; NULL stays NULL (``greatest`` would not keep it)."""
    units = F.col("Predicted_Units")
    return p.select(
        "Prediction_ID", "Date", "Product",
        F.when(units < floor, F.lit(floor)).otherwise(units).cast("int").alias("Predicted_Units"),
        "Execution_Date",
    )


CLAMP_PREDICTIONS_SQL = """
SELECT Prediction_ID, Date, Product,
       CASE WHEN Predicted_Units < 0 THEN 0 ELSE Predicted_Units END AS Predicted_Units, Execution_Date
FROM demand_predictions
"""


def latest_run_predictions(p: DataFrame) -> DataFrame:
    """Rows written on the calendar day of the latest Execution_Date; NULL stamps are dropped.

    The day is a half-open range on the raw timestamp, so the filter reaches
    the Parquet scan instead of being applied to every row after reading.
    """
    day_start = p.select(F.to_timestamp_ntz(F.to_date(F.max("Execution_Date")))).scalar()
    stamp = F.col("Execution_Date")
    next_day = day_start + F.expr("INTERVAL 1 DAY")
    return p.where((stamp >= day_start) & (stamp < next_day)).select(*PREDICTION_COLUMNS)


LATEST_RUN_PREDICTIONS_SQL = """
SELECT * FROM demand_predictions
WHERE CAST(Execution_Date AS DATE) = (SELECT CAST(max(Execution_Date) AS DATE) FROM demand_predictions)
"""


def prediction_integrity_report(p: DataFrame, h: DataFrame) -> DataFrame:
    """One row combining every integrity check.

    The predictions are read twice: two columns for the latest stamp and the
    number of products, then once for all checks together, summed per date and
    product, per date and in total.
    """
    whole = p.select(F.struct(F.max("Execution_Date").alias("last"),
                              F.count_distinct("Product").alias("products"))).scalar()
    run_day = F.to_timestamp_ntz(F.to_date(whole["last"]))
    stamp, units = F.col("Execution_Date"), F.col("Predicted_Units")
    keys = p.groupBy("Date", "Product").agg(
        F.count(F.lit(1)).alias("Rows"),
        F.count_if(units <= 0).alias("Invalid"),
        F.count_if(units.isNull()).alias("Missing"),
        F.count_if((stamp >= run_day) & (stamp < run_day + F.expr("INTERVAL 1 DAY"))).alias("Latest"),
        F.max(stamp).alias("Last"),
    )
    sold = h.select("Date", "Product").distinct().withColumn("Sold", F.lit(True))
    dates = keys.join(sold, ["Date", "Product"], "left").groupBy("Date").agg(
        *[F.sum(c).alias(c) for c in ("Rows", "Invalid", "Missing", "Latest")],
        F.count_if(F.col("Rows") > 1).alias("Repeated"),
        F.sum(F.when(F.col("Sold").isNull(), F.col("Rows")).otherwise(0)).alias("Orphans"),
        F.sum(F.when(F.col("Product").isNotNull(), F.col("Rows")).otherwise(0)).alias("Named"),
        F.max("Last").alias("Last"),
    )

    def total(column) -> F.Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("long")

    return dates.agg(
        total("Rows").alias("Total_Rows"),
        total("Repeated").alias("Duplicate_Keys"),
        total("Invalid").alias("Invalid_Rows"),
        total("Missing").alias("Null_Predictions"),
        total("Orphans").alias("Orphan_Rows"),
        F.count_if(F.col("Named") < whole["products"]).alias("Incomplete_Dates"),
        total(F.col("Rows") - F.col("Latest")).alias("Stale_Rows"),
        F.max("Last").alias("Last_Execution_Timestamp"),
    )


PREDICTION_INTEGRITY_REPORT_SQL = f"""
SELECT (SELECT count(*) FROM demand_predictions) AS Total_Rows,
       (SELECT count(*) FROM ({DUPLICATE_PREDICTIONS_SQL})) AS Duplicate_Keys,
       (SELECT count(*) FROM demand_predictions WHERE Predicted_Units <= 0) AS Invalid_Rows,
       (SELECT count(*) FROM demand_predictions WHERE Predicted_Units IS NULL) AS Null_Predictions,
       (SELECT count(*) FROM ({ORPHAN_PREDICTIONS_SQL})) AS Orphan_Rows,
       (SELECT count(*) FROM (SELECT Date FROM demand_predictions GROUP BY Date
            HAVING count(Product) < (SELECT count(DISTINCT Product) FROM demand_predictions))) AS Incomplete_Dates,
       (SELECT count(*) FROM demand_predictions) - (SELECT count(*) FROM ({LATEST_RUN_PREDICTIONS_SQL})) AS Stale_Rows,
       (SELECT max(Execution_Date) FROM demand_predictions) AS Last_Execution_Timestamp
"""


#: Standard normal quantile of a 95% service level.
SERVICE_FACTOR = 1.645


def replenishment_targets(p: DataFrame, h: DataFrame, products: DataFrame,
                          service_factor: float = SERVICE_FACTOR) -> DataFrame:
    """Expected units per catalogue product over the forecast days ahead, plus safety stock.

    Uses the latest run's forecasts, the last written one of each date and
    product, with negative units as 0. Days ahead follow the day of the run and
    end with the product's retirement. Safety stock grows with the spread of
    past forecast errors; it is NULL with fewer than two of them.
    """
    run_day = p.select(F.to_date(F.max("Execution_Date"))).scalar()
    forecasts = (latest_run_predictions(p).dropna(subset=["Date", "Product", "Predicted_Units"])
                 .groupBy("Date", "Product")
                 .agg(F.greatest(F.max_by("Predicted_Units", "Prediction_ID"), F.lit(0)).alias("Forecast")))
    on_sale = F.col("Retired_Date").isNull() | (F.col("Date") <= F.col("Retired_Date"))
    ahead = (forecasts.where(F.col("Date") > run_day)
             .join(products.select("Product", "Retired_Date"), "Product").where(on_sale)
             .groupBy("Product").agg(F.count(F.lit(1)).alias("Horizon_Days"), F.sum("Forecast").alias("Horizon_Units")))
    errors = (h.where(F.col("Units_Sold").isNotNull()).select("Date", "Product", "Units_Sold")
              .join(forecasts, ["Date", "Product"]).groupBy("Product")
              .agg(F.count(F.lit(1)).alias("Pairs"),
                   F.stddev_samp((F.col("Units_Sold") - F.col("Forecast")).cast("double")).alias("Error_SD")))
    stock = F.lit(service_factor) * F.col("Error_SD") * F.sqrt("Horizon_Days")
    return ahead.join(errors, "Product", "left").select(
        "Product", "Horizon_Days", "Horizon_Units", F.coalesce("Pairs", F.lit(0)).alias("Pairs"), "Error_SD",
        stock.alias("Safety_Stock"), (F.col("Horizon_Units") + stock).alias("Order_Up_To"))


REPLENISHMENT_TARGETS_SQL = f"""
WITH f AS (SELECT Date, Product, greatest(arg_max(Predicted_Units, Prediction_ID), 0) AS Forecast
           FROM ({LATEST_RUN_PREDICTIONS_SQL}) r
           WHERE Date IS NOT NULL AND Product IS NOT NULL AND Predicted_Units IS NOT NULL GROUP BY Date, Product),
     a AS (SELECT Product, count(*) AS Horizon_Days, CAST(sum(Forecast) AS BIGINT) AS Horizon_Units
           FROM f JOIN products USING (Product)
           WHERE Date > (SELECT CAST(max(Execution_Date) AS DATE) FROM demand_predictions)
             AND (Retired_Date IS NULL OR Date <= Retired_Date) GROUP BY Product),
     e AS (SELECT Product, count(*) AS Pairs, stddev_samp(CAST(Units_Sold - Forecast AS DOUBLE)) AS Error_SD
           FROM demand_history JOIN f USING (Date, Product) WHERE Units_Sold IS NOT NULL GROUP BY Product)
SELECT Product, Horizon_Days, Horizon_Units, coalesce(Pairs, 0) AS Pairs, Error_SD,
       {SERVICE_FACTOR} * Error_SD * sqrt(Horizon_Days) AS Safety_Stock,
       Horizon_Units + {SERVICE_FACTOR} * Error_SD * sqrt(Horizon_Days) AS Order_Up_To
FROM a LEFT JOIN e USING (Product)
"""
