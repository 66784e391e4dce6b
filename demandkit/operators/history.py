"""Analytics over the stored daily history (one row per product and sales day).

Products compare exactly, a NULL Product is its own group, and averages of
the integer ``Units_Sold`` column follow the store's integer rule (truncate
toward zero) wherever a report shows them as integers.

Each ``*_SQL`` constant states the same result in DuckDB SQL over a view named
``demand_history``; tests compare the Spark operator with it.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandkit.functions.calendar import holiday_flag, is_weekend, month_key
from demandkit.functions.stats import int_mean, mean_or_null
from demandkit.schemas import HISTORY_COLUMNS, MAX_PRODUCT_LENGTH



def _units_sum() -> F.Column:
    return F.sum(F.col("Units_Sold").cast("long"))


def scan_history(h: DataFrame) -> DataFrame:
    """Every row and column, unchanged."""
    return h.select(*HISTORY_COLUMNS)


SCAN_HISTORY_SQL = "SELECT * FROM demand_history"


def training_extract(h: DataFrame) -> DataFrame:
    """The four modelling columns; price is not extracted."""
    return h.select("Date", "Product", "Units_Sold", "Is_Holiday")


TRAINING_EXTRACT_SQL = "SELECT Date, Product, Units_Sold, Is_Holiday FROM demand_history"


def record_count(h: DataFrame) -> DataFrame:
    return h.agg(F.count(F.lit(1)).alias("Total_Records"))


RECORD_COUNT_SQL = "SELECT count(*) AS Total_Records FROM demand_history"


def history_range(h: DataFrame) -> DataFrame:
    return h.agg(F.min("Date").alias("Start_Date"), F.max("Date").alias("End_Date"))


HISTORY_RANGE_SQL = "SELECT min(Date) AS Start_Date, max(Date) AS End_Date FROM demand_history"


def volume_by_product(h: DataFrame) -> DataFrame:
    return h.groupBy("Product").agg(F.count(F.lit(1)).alias("Record_Count"), _units_sum().alias("Total_Units"))


VOLUME_BY_PRODUCT_SQL = """
SELECT Product, count(*) AS Record_Count, CAST(sum(Units_Sold) AS BIGINT) AS Total_Units
FROM demand_history GROUP BY Product
"""


def demand_by_product(h: DataFrame) -> DataFrame:
    return h.groupBy("Product").agg(
        int_mean("Units_Sold").alias("Average_Daily_Demand"),
        F.max("Units_Sold").alias("Peak_Demand"),
    )


DEMAND_BY_PRODUCT_SQL = """
SELECT Product, CAST(sum(Units_Sold) // count(Units_Sold) AS INTEGER) AS Average_Daily_Demand,
       max(Units_Sold) AS Peak_Demand
FROM demand_history GROUP BY Product
"""


def demand_by_holiday(h: DataFrame) -> DataFrame:
    return h.groupBy("Is_Holiday").agg(
        F.count(F.lit(1)).alias("Total_Days"), int_mean("Units_Sold").alias("Avg_Demand")
    )


DEMAND_BY_HOLIDAY_SQL = """
SELECT Is_Holiday, count(*) AS Total_Days,
       CAST(sum(Units_Sold) // count(Units_Sold) AS INTEGER) AS Avg_Demand
FROM demand_history GROUP BY Is_Holiday
"""


def top_sales_days(h: DataFrame, k: int = 10) -> DataFrame:
    """The k rows with most units; NULL units rank last, ties go to the smaller Record_ID."""
    return h.orderBy(F.col("Units_Sold").desc_nulls_last(), F.col("Record_ID").asc()).limit(k)


TOP_SALES_DAYS_SQL = """
SELECT * FROM demand_history ORDER BY Units_Sold DESC NULLS LAST, Record_ID LIMIT 10
"""


def average_price(h: DataFrame) -> DataFrame:
    """Unweighted mean price; Spark keeps the decimal exact and rounds half up to 6 places."""
    return h.groupBy("Product").agg(F.avg("Unit_Price").alias("Average_Price"))


AVERAGE_PRICE_SQL = """
SELECT Product,
       CAST(CAST((2 * sum(CAST(Unit_Price * 100 AS HUGEINT)) * 10000 + count(Unit_Price))
                 // (2 * count(Unit_Price)) AS DECIMAL(20, 0)) * CAST(0.000001 AS DECIMAL(7, 6))
            AS DECIMAL(14, 6)) AS Average_Price
FROM demand_history GROUP BY Product
"""


def monthly_demand(h: DataFrame) -> DataFrame:
    return (
        h.groupBy(month_key("Date").alias("Month"))
        .agg(_units_sum().alias("Monthly_Total_Units"))
        .orderBy("Month")
    )


MONTHLY_DEMAND_SQL = """
SELECT strftime(Date, '%Y-%m') AS Month, CAST(sum(Units_Sold) AS BIGINT) AS Monthly_Total_Units
FROM demand_history GROUP BY 1 ORDER BY 1
"""


def revenue_by_product(h: DataFrame) -> DataFrame:
    """Exact decimal revenue: INT units times DECIMAL(10,2) price, summed as DECIMAL(31,2)."""
    return (
        h.groupBy("Product")
        .agg(F.sum(F.col("Units_Sold") * F.col("Unit_Price")).alias("Total_Revenue"))
        .orderBy(F.col("Total_Revenue").desc())
    )


REVENUE_BY_PRODUCT_SQL = """
SELECT Product, CAST(sum(CAST(Units_Sold AS DECIMAL(38, 0)) * Unit_Price) AS DECIMAL(31, 2)) AS Total_Revenue
FROM demand_history GROUP BY Product ORDER BY Total_Revenue DESC
"""


def bottom_products(h: DataFrame, k: int = 5) -> DataFrame:
    """The k lowest-volume products; NULL totals rank lowest, ties by Product (NULL first)."""
    return (
        h.groupBy("Product")
        .agg(_units_sum().alias("Total_Units"))
        .orderBy(F.col("Total_Units").asc_nulls_first(), F.col("Product").asc_nulls_first())
        .limit(k)
    )


BOTTOM_PRODUCTS_SQL = """
SELECT Product, CAST(sum(Units_Sold) AS BIGINT) AS Total_Units
FROM demand_history GROUP BY Product
ORDER BY Total_Units ASC NULLS FIRST, Product ASC NULLS FIRST LIMIT 5
"""


def price_volatility(h: DataFrame) -> DataFrame:
    return h.groupBy("Product").agg(
        F.stddev_samp(F.col("Unit_Price").cast("double")).alias("Price_Volatility")
    )


PRICE_VOLATILITY_SQL = """
SELECT Product, stddev_samp(CAST(Unit_Price AS DOUBLE)) AS Price_Volatility
FROM demand_history GROUP BY Product
"""


def null_units_count(h: DataFrame) -> DataFrame:
    return h.agg(F.count_if(F.col("Units_Sold").isNull()).alias("Null_Units_Sold_Count"))


NULL_UNITS_COUNT_SQL = """
SELECT count(*) AS Null_Units_Sold_Count FROM demand_history WHERE Units_Sold IS NULL
"""


def holiday_effect_by_product(h: DataFrame) -> DataFrame:
    return (
        h.groupBy("Product", "Is_Holiday")
        .agg(mean_or_null("Units_Sold").alias("Avg_Demand"))
        .orderBy(F.col("Product").asc_nulls_first(), F.col("Is_Holiday").asc_nulls_first())
    )


HOLIDAY_EFFECT_BY_PRODUCT_SQL = """
SELECT Product, Is_Holiday, avg(CAST(Units_Sold AS DOUBLE)) AS Avg_Demand
FROM demand_history GROUP BY Product, Is_Holiday
ORDER BY Product NULLS FIRST, Is_Holiday NULLS FIRST
"""


def demand_spikes(h: DataFrame, factor: float | str | Decimal = 1.5) -> DataFrame:
    """Rows whose units exceed ``factor`` times the product's integer mean, compared exactly.

    The per-product mean is a partial aggregate (map-side combined, so a hot
    product costs nothing extra); the join back lets adaptive execution choose
    a broadcast when the product list is small and a skew-split sort-merge
    join when it is not.
    """
    exact = F.lit(Decimal(str(factor)))
    means = h.groupBy("Product").agg(int_mean("Units_Sold").alias("Product_Avg"))
    means = means.withColumnRenamed("Product", "__product")
    spikes = h.where(F.col("Units_Sold").isNotNull()).join(
        means, h["Product"].eqNullSafe(F.col("__product")), "inner"
    )
    return (
        spikes.where(F.col("Units_Sold").cast("decimal(20,0)") > F.col("Product_Avg").cast("decimal(20,0)") * exact)
        .select(*HISTORY_COLUMNS, "Product_Avg")
        .orderBy(F.col("Product").asc_nulls_first(), F.col("Units_Sold").desc())
    )


DEMAND_SPIKES_SQL = """
WITH m AS (SELECT Product, CAST(sum(Units_Sold) // count(Units_Sold) AS INTEGER) AS Product_Avg
           FROM demand_history GROUP BY Product)
SELECT h.*, m.Product_Avg FROM demand_history h JOIN m ON h.Product IS NOT DISTINCT FROM m.Product
WHERE CAST(h.Units_Sold AS DECIMAL(20, 1)) > CAST(m.Product_Avg AS DECIMAL(20, 1)) * 1.5
ORDER BY h.Product NULLS FIRST, h.Units_Sold DESC
"""


def month_over_month(h: DataFrame) -> DataFrame:
    """Monthly units beside the product's previous month with rows (a month without rows is skipped)."""
    monthly = h.groupBy("Product", month_key("Date").alias("Month")).agg(
        _units_sum().alias("Current_Month_Sales")
    )
    w = Window.partitionBy("Product").orderBy("Month")
    return monthly.select(
        "Product", "Month", "Current_Month_Sales",
        F.lag("Current_Month_Sales").over(w).alias("Previous_Month_Sales"),
    )


MONTH_OVER_MONTH_SQL = """
WITH m AS (SELECT Product, strftime(Date, '%Y-%m') AS Month, CAST(sum(Units_Sold) AS BIGINT) AS Current_Month_Sales
           FROM demand_history GROUP BY 1, 2)
SELECT Product, Month, Current_Month_Sales,
       lag(Current_Month_Sales) OVER (PARTITION BY Product ORDER BY Month) AS Previous_Month_Sales
FROM m
"""


def demand_volatility(h: DataFrame) -> DataFrame:
    """Coefficient of variation; NULL for a zero mean or fewer than two values. Ascending, NULL first."""
    units = F.col("Units_Sold").cast("double")
    stats = h.groupBy("Product").agg(F.stddev_samp(units).alias("__sd"), F.avg(units).alias("__mean"))
    return (
        stats.select(
            "Product",
            F.when(F.col("__mean") != 0, F.col("__sd") / F.col("__mean")).alias("Demand_Volatility_Index"),
        )
        .orderBy(F.col("Demand_Volatility_Index").asc_nulls_first())
    )


DEMAND_VOLATILITY_SQL = """
SELECT Product,
       CASE WHEN avg(CAST(Units_Sold AS DOUBLE)) <> 0
            THEN stddev_samp(CAST(Units_Sold AS DOUBLE)) / avg(CAST(Units_Sold AS DOUBLE)) END
         AS Demand_Volatility_Index
FROM demand_history GROUP BY Product ORDER BY Demand_Volatility_Index NULLS FIRST
"""


def history_date_gaps(h: DataFrame) -> DataFrame:
    """Missing calendar days strictly inside each product's first and last recorded day.

    Only the gaps are generated: each product's distinct days are ordered (a
    product has at most one row per day of the span, so a window partition
    is small) and the days between neighbours are expanded.
    """
    days = h.where(F.col("Product").isNotNull()).select("Product", "Date").distinct()
    w = Window.partitionBy("Product").orderBy("Date")
    with_next = days.select("Product", "Date", F.lead("Date").over(w).alias("__next"))
    gaps = with_next.where(F.datediff("__next", "Date") > 1)
    return gaps.select(
        "Product",
        F.explode(F.sequence(F.date_add("Date", 1), F.date_sub("__next", 1))).alias("Date"),
    )


HISTORY_DATE_GAPS_SQL = """
WITH b AS (SELECT Product, min(Date) AS lo, max(Date) AS hi FROM demand_history
           WHERE Product IS NOT NULL GROUP BY Product),
     g AS (SELECT Product, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS Date FROM b)
SELECT g.Product, g.Date FROM g
WHERE NOT EXISTS (SELECT 1 FROM demand_history h WHERE h.Product = g.Product AND h.Date = g.Date)
"""


def weekend_effect_by_product(h: DataFrame) -> DataFrame:
    return h.groupBy("Product", is_weekend("Date").alias("Is_Weekend")).agg(
        F.count(F.lit(1)).alias("Rows"), mean_or_null("Units_Sold").alias("Avg_Demand")
    )


WEEKEND_EFFECT_BY_PRODUCT_SQL = """
SELECT Product, CAST(isodow(Date) >= 6 AS INTEGER) AS Is_Weekend, count(*) AS Rows,
       avg(CAST(Units_Sold AS DOUBLE)) AS Avg_Demand
FROM demand_history GROUP BY 1, 2
"""


def holiday_flags(h: DataFrame) -> DataFrame:
    """Recompute the holiday flag from the date; the stored flag is ignored."""
    return h.select("Record_ID", "Date", holiday_flag("Date").alias("Is_Holiday"))


HOLIDAY_FLAGS_SQL = """
SELECT Record_ID, Date, CAST(month(Date) = 12 AND day(Date) = 25 AS INTEGER) AS Is_Holiday FROM demand_history
"""


def history_quality_report(h: DataFrame) -> DataFrame:
    """One-row data-quality summary, in one pass grouped by (Date, Product).

    The first aggregation counts the per-key problems and is map-side
    combined; the second folds the per-key counts into the single report row.
    """
    units, price = F.col("Units_Sold"), F.col("Unit_Price")
    flag = F.col("Is_Holiday")
    per_key = h.groupBy("Date", "Product").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(units.isNull()).alias("null_units"),
        F.count_if(price.isNull()).alias("null_price"),
        F.count_if(flag.isNull()).alias("null_holiday"),
        F.count_if(units < 0).alias("negative_units"),
        F.count_if(flag.isNotNull() & (flag != holiday_flag("Date"))).alias("bad_holiday"),
    )
    repeated = F.col("Product").isNotNull() & (F.col("n") > 1)

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    return per_key.agg(
        total("n").alias("Total_Rows"),
        total("null_units").alias("Null_Units"),
        total("null_price").alias("Null_Price"),
        total(F.when(F.col("Product").isNull(), F.col("n"))).alias("Null_Product"),
        total("null_holiday").alias("Null_Holiday"),
        total("negative_units").alias("Negative_Units"),
        F.count_if(repeated).alias("Repeated_Keys"),
        total(F.when(repeated, F.col("n") - 1)).alias("Extra_Rows"),
        total("bad_holiday").alias("Bad_Holiday"),
        total(F.when(F.length("Product") > MAX_PRODUCT_LENGTH, F.col("n"))).alias("Long_Products"),
    )


HISTORY_QUALITY_REPORT_SQL = """
WITH k AS (SELECT Date, Product, count(*) AS n FROM demand_history GROUP BY 1, 2)
SELECT count(*) AS Total_Rows,
       count(*) FILTER (WHERE Units_Sold IS NULL) AS Null_Units,
       count(*) FILTER (WHERE Unit_Price IS NULL) AS Null_Price,
       count(*) FILTER (WHERE Product IS NULL) AS Null_Product,
       count(*) FILTER (WHERE Is_Holiday IS NULL) AS Null_Holiday,
       count(*) FILTER (WHERE Units_Sold < 0) AS Negative_Units,
       (SELECT count(*) FROM k WHERE Product IS NOT NULL AND n > 1) AS Repeated_Keys,
       (SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM k WHERE Product IS NOT NULL AND n > 1) AS Extra_Rows,
       count(*) FILTER (WHERE Is_Holiday IS NOT NULL
                        AND Is_Holiday <> CAST(month(Date) = 12 AND day(Date) = 25 AS INTEGER)) AS Bad_Holiday,
       count(*) FILTER (WHERE length(Product) > 50) AS Long_Products
FROM demand_history
"""


def approx_demand_quantiles(h: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate P50/P90/P99 of daily units per product.

    ``percentile_approx`` keeps a mergeable sketch per group, so it is a
    partial aggregate; with ``accuracy`` 1000 the rank error is at most
    n / 1000, a tenth of the 1% a service-level report can tolerate, while
    each product's sketch stays small.
    """
    units = F.col("Units_Sold")
    q = h.where(F.col("Product").isNotNull() & units.isNotNull()).groupBy("Product").agg(
        F.count(F.lit(1)).alias("Rows"),
        F.percentile_approx(units, [0.5, 0.9, 0.99], accuracy).alias("__q"),
    )
    return q.select(
        "Product", "Rows",
        F.col("__q")[0].cast("int").alias("P50"),
        F.col("__q")[1].cast("int").alias("P90"),
        F.col("__q")[2].cast("int").alias("P99"),
    )
