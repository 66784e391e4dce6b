"""Time-series features for the demand model.

A product's series is its history rows ordered by Date, then Record_ID.
Positions count rows, not days: a missing day is skipped, never filled.
Rows with a NULL Product belong to no series and get NULL features.

All window features share one window specification, so Spark computes the
lags, the rolling mean and the position with one shuffle on Product, one sort
and one Window operator. Rows without a product skip the window entirely. A product has at most one row per day of the
history's span (plus repeated loads), so each window partition stays small
however many products there are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandkit.functions.calendar import day_of_week, is_weekend
from demandkit.operators.numbering import dense_index

LAGS = (1, 7, 15)
ROLLING_ROWS = 15

# Model inputs in the order the forest sees them; product indicators follow.
NUMERIC_FEATURES = [
    "Is_Holiday", "Lag_1", "Lag_7", "Lag_15", "Rolling_Mean_15", "Month", "Day_Of_Week", "Is_Weekend",
]
LABEL = "Units_Sold"


def series_window() -> Window:
    return Window.partitionBy("Product").orderBy("Date", "Record_ID")


def with_series_columns(h: DataFrame, columns: list) -> DataFrame:
    """Add window ``columns`` computed over each product's series.

    Rows with a NULL Product belong to no series: they bypass the window and
    get NULL for every added column, so they never pile up in one window
    partition however many of them a feed carries.
    """
    in_series = h.where(F.col("Product").isNotNull()).select("*", *columns)
    outside = h.where(F.col("Product").isNull())
    for field in in_series.schema.fields[len(h.columns):]:
        outside = outside.withColumn(field.name, F.lit(None).cast(field.dataType))
    return in_series.unionByName(outside)


def position_column():
    return F.row_number().over(series_window()).cast("long").alias("Series_Position")


def lag_columns(lags=LAGS) -> list:
    w = series_window()
    return [F.lag("Units_Sold", n).over(w).alias(f"Lag_{n}") for n in lags]


def rolling_mean_column(n: int = ROLLING_ROWS, name: str | None = None):
    """Mean of the n preceding rows' units, excluding the row itself; NULL unless all n are present."""
    frame = series_window().rowsBetween(-n, -1)
    units = F.col("Units_Sold")
    return F.when(F.count(units).over(frame) == n, F.avg(units.cast("double")).over(frame)).alias(
        name or f"Rolling_Mean_{n}"
    )


def ordered_series(h: DataFrame) -> DataFrame:
    """1-based position of each row in its product's series; NULL for NULL products."""
    return with_series_columns(h.select("Record_ID", "Product", "Date"), [position_column()])


def with_lags(h: DataFrame, lags=LAGS) -> DataFrame:
    return with_series_columns(h, lag_columns(lags))


def with_rolling_mean(h: DataFrame, n: int = ROLLING_ROWS) -> DataFrame:
    return with_series_columns(h, [rolling_mean_column(n)])


def lag_features(h: DataFrame) -> DataFrame:
    return with_series_columns(h.select("Record_ID", "Product", "Date", "Units_Sold"), lag_columns()) \
        .select("Record_ID", "Lag_1", "Lag_7", "Lag_15")


def rolling_mean_feature(h: DataFrame) -> DataFrame:
    return with_series_columns(h.select("Record_ID", "Product", "Date", "Units_Sold"), [rolling_mean_column()]) \
        .select("Record_ID", "Rolling_Mean_15")


_SERIES_SQL = """
SELECT *, CASE WHEN Product IS NOT NULL THEN row_number() OVER w END AS pos,
       CASE WHEN Product IS NOT NULL THEN lag(Units_Sold, 1) OVER w END AS Lag_1,
       CASE WHEN Product IS NOT NULL THEN lag(Units_Sold, 7) OVER w END AS Lag_7,
       CASE WHEN Product IS NOT NULL THEN lag(Units_Sold, 15) OVER w END AS Lag_15,
       CASE WHEN Product IS NOT NULL AND count(Units_Sold) OVER r = 15
            THEN avg(CAST(Units_Sold AS DOUBLE)) OVER r END AS Rolling_Mean_15
FROM demand_history
WINDOW w AS (PARTITION BY Product ORDER BY Date, Record_ID),
       r AS (PARTITION BY Product ORDER BY Date, Record_ID ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING)
"""

ORDERED_SERIES_SQL = f"SELECT Record_ID, Product, Date, pos AS Series_Position FROM ({_SERIES_SQL}) s"
LAG_FEATURES_SQL = f"SELECT Record_ID, Lag_1, Lag_7, Lag_15 FROM ({_SERIES_SQL}) s"
ROLLING_MEAN_FEATURE_SQL = f"SELECT Record_ID, Rolling_Mean_15 FROM ({_SERIES_SQL}) s"
COMPLETE_FEATURE_ROWS_SQL = f"""
SELECT Record_ID, Date, Product, Units_Sold, Is_Holiday, Lag_1, Lag_7, Lag_15, Rolling_Mean_15
FROM ({_SERIES_SQL}) s
WHERE Date IS NOT NULL AND Product IS NOT NULL AND Units_Sold IS NOT NULL AND Is_Holiday IS NOT NULL
  AND Lag_1 IS NOT NULL AND Lag_7 IS NOT NULL AND Lag_15 IS NOT NULL AND Rolling_Mean_15 IS NOT NULL
"""


def complete_feature_rows(h: DataFrame) -> DataFrame:
    """Rows whose modelling inputs and window features are all present.

    Each series loses its first 15 rows, and one NULL unit removes that row
    and the next 15. Price plays no part.
    """
    series = h.where(F.col("Product").isNotNull()).select(
        "Record_ID", "Date", "Product", "Units_Sold", "Is_Holiday", *lag_columns(), rolling_mean_column()
    )
    required = ["Date", "Units_Sold", "Is_Holiday", "Lag_1", "Lag_7", "Lag_15", "Rolling_Mean_15"]
    return series.dropna(subset=required)


def with_calendar_features(df: DataFrame) -> DataFrame:
    """Month 1-12, Day_Of_Week with Monday = 0, Is_Weekend 1 on Saturday and Sunday."""
    return df.select(
        "*",
        F.month("Date").alias("Month"),
        day_of_week("Date").alias("Day_Of_Week"),
        is_weekend("Date").alias("Is_Weekend"),
    )


def calendar_features(h: DataFrame) -> DataFrame:
    return with_calendar_features(h.select("Record_ID", "Date")).drop("Date")


CALENDAR_FEATURES_SQL = """
SELECT Record_ID, month(Date) AS Month, isodow(Date) - 1 AS Day_Of_Week,
       CAST(isodow(Date) >= 6 AS INTEGER) AS Is_Weekend FROM demand_history
"""


def product_codes(rows: DataFrame) -> DataFrame:
    """Index of every distinct product of ``rows`` by code point (0-based), with the product count.

    The index is built by the distributed numbering helper, not collected to
    the driver, so it scales with the catalogue.
    """
    index = dense_index(rows, "Product", "Product_Index", start=0)
    n = index.select(F.count(F.lit(1))).scalar()
    return index.select(
        "Product", F.col("Product_Index").cast("int").alias("Product_Index"), n.cast("int").alias("Product_Count")
    )


def encode_products(rows: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """Attach Product_Index and Product_Count (the one-hot position and length) to every row."""
    codes = product_codes(rows) if codes is None else codes
    return rows.join(codes, "Product", "inner")


def product_indicators(h: DataFrame) -> DataFrame:
    return encode_products(complete_feature_rows(h)).select("Record_ID", "Product_Index", "Product_Count")


PRODUCT_INDICATORS_SQL = f"""
WITH c AS ({COMPLETE_FEATURE_ROWS_SQL}),
     k AS (SELECT Product, CAST(row_number() OVER (ORDER BY Product) - 1 AS INTEGER) AS Product_Index,
                  CAST(count(*) OVER () AS INTEGER) AS Product_Count
           FROM (SELECT DISTINCT Product FROM c) d)
SELECT c.Record_ID, k.Product_Index, k.Product_Count FROM c JOIN k USING (Product)
"""

FEATURE_TABLE_COLUMNS = [
    "Record_ID", "Date", "Product", "Units_Sold", "Is_Holiday", "Lag_1", "Lag_7", "Lag_15",
    "Rolling_Mean_15", "Month", "Day_Of_Week", "Is_Weekend", "Product_Index", "Product_Count",
]


def feature_table(h: DataFrame, store: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """The modelling table: label, holiday flag, lags, rolling mean, calendar fields and product code.

    The complete rows are used twice, for the product codes and for the table.
    Jobs pass ``store`` (a checkpoint, say) to keep them instead of computing
    the windows again.
    """
    complete = store(with_calendar_features(complete_feature_rows(h)))
    return encode_products(complete).select(*FEATURE_TABLE_COLUMNS)


FEATURE_TABLE_SQL = f"""
WITH c AS ({COMPLETE_FEATURE_ROWS_SQL}),
     k AS (SELECT Product, CAST(row_number() OVER (ORDER BY Product) - 1 AS INTEGER) AS Product_Index,
                  CAST(count(*) OVER () AS INTEGER) AS Product_Count
           FROM (SELECT DISTINCT Product FROM c) d)
SELECT c.*, month(Date) AS Month, isodow(Date) - 1 AS Day_Of_Week, CAST(isodow(Date) >= 6 AS INTEGER) AS Is_Weekend,
       k.Product_Index, k.Product_Count
FROM c JOIN k USING (Product)
"""
