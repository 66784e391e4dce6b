"""Reports on current, valid sale lines: subtotals at every level, mergeable daily summaries, joint purchases."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.operators.lines import CHECKED_LINES_SQL, line_cents

DIMENSIONS = ["Category", "Product", "Channel", "Month"]


def demand_cube(valid_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, units and exact revenue for every choice of category, product, channel and month.

    ``Kept`` names the dimensions a row keeps; the others are NULL. A line's own
    NULL is a value like any other, so only ``Kept`` tells it from a subtotal.
    Lines are summed up per full combination first; the subtotals are built
    from these sums.
    """
    finest = valid_lines.groupBy("Product", "Channel", F.date_format("Sale_Date", "yyyy-MM").alias("Month")).agg(
        F.count(F.lit(1)).alias("Lines"), F.sum(F.col("Units_Sold").cast("long")).alias("Units"),
        F.sum(F.col("Units_Sold").cast("long") * line_cents(F.col("Unit_Price"))).alias("Cents"))
    kept = F.concat_ws(",", *(F.when(F.grouping(d) == 0, d) for d in DIMENSIONS))
    cube = finest.join(products.select("Product", "Category"), "Product", "left").cube(*DIMENSIONS).agg(
        kept.alias("Kept"), *(F.sum(c).alias(c) for c in ("Lines", "Units", "Cents")))
    # Without lines, the grand total alone would remain.
    return cube.where("Lines > 0").select(
        "Kept", *DIMENSIONS, "Lines", "Units", (F.col("Cents").cast("decimal(20,0)") / 100).cast("decimal(20,2)").alias("Revenue"))


_VALID_LINES_SQL = f"""
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Line_ID ORDER BY Received_At DESC, Batch_ID DESC) AS rn
               FROM ({CHECKED_LINES_SQL}) c) t WHERE rn = 1 AND Reason IS NULL
"""

DEMAND_CUBE_SQL = f"""
WITH l AS (SELECT p.Category, v.Product, v.Channel, strftime(v.Sale_Date, '%Y-%m') AS Month, v.Units_Sold,
                  CAST(round(CAST(v.Unit_Price AS DECIMAL(38, 10)), 2) AS DECIMAL(20, 2)) AS Price
           FROM ({_VALID_LINES_SQL}) v LEFT JOIN products p ON p.Product = v.Product)
SELECT concat_ws(',', CASE WHEN grouping(Category) = 0 THEN 'Category' END, CASE WHEN grouping(Product) = 0 THEN 'Product' END,
                 CASE WHEN grouping(Channel) = 0 THEN 'Channel' END, CASE WHEN grouping(Month) = 0 THEN 'Month' END) AS Kept,
       Category, Product, Channel, Month, count(*) AS Lines, CAST(sum(Units_Sold) AS BIGINT) AS Units,
       CAST(sum(Units_Sold * Price) AS DECIMAL(20, 2)) AS Revenue
FROM l GROUP BY CUBE (Category, Product, Channel, Month) HAVING count(*) > 0
"""

#: Accuracy of the summaries: values are off by about 0.2% in rank, distinct orders by about 0.8%.
VALUE_SKETCH_SIZE, ORDER_SKETCH_BITS = 1_000, 14


def day_summaries(valid_lines: DataFrame) -> DataFrame:
    """One small mergeable summary per sale day: line count, sketch of order references, sketch of line values."""
    return valid_lines.groupBy(F.col("Sale_Date").alias("Date")).agg(
        F.count(F.lit(1)).alias("Lines"),
        F.theta_sketch_agg("Order_Ref", ORDER_SKETCH_BITS).alias("Orders"),
        F.kll_sketch_agg_double(F.col("Units_Sold") * F.col("Unit_Price"), VALUE_SKETCH_SIZE).alias("Line_Values"))


def period_report(summaries: DataFrame) -> DataFrame:
    """Lines, distinct orders and quantiles of line values per week (from Monday) and month, from daily summaries alone."""
    def report(period: str) -> DataFrame:
        merged = summaries.groupBy(F.trunc("Date", period).alias("Start_Date")).agg(
            F.sum("Lines").alias("Lines"), F.theta_union_agg("Orders", ORDER_SKETCH_BITS).alias("Orders"),
            F.kll_merge_agg_double("Line_Values").alias("Line_Values"))
        quantile = lambda q: F.kll_sketch_get_quantile_double("Line_Values", F.lit(q).cast("double"))
        return merged.select(F.lit(period).alias("Period"), "Start_Date", "Lines",
                             F.theta_sketch_estimate("Orders").alias("Orders"),
                             *(quantile(q).alias(f"P{round(100 * q)}") for q in (0.5, 0.9, 0.99)))

    return reduce(DataFrame.unionByName, [report("week"), report("month")])


#: A set is reported if at least this many orders hold it, and at least one order in so many.
LEAST_ORDERS, ORDERS_PER_SET = 10, 10_000


def bought_together(valid_lines: DataFrame) -> DataFrame:
    """Sets of two or more products that many orders hold, with the number of orders and the lift.

    An order is all lines with one Order_Ref that sell something; returns don't
    count. Lift compares the share of orders that hold the set with what
    independent purchases would give. Sets are grown from a prefix tree of the
    orders (FP-growth), so no pairs of lines are formed.
    """
    spark = valid_lines.sparkSession
    orders = valid_lines.where((F.col("Units_Sold") > 0) & F.col("Order_Ref").isNotNull()).groupBy("Order_Ref").agg(
        F.collect_set("Product").alias("items")).select("items").checkpoint(eager=True)
    total = orders.count()
    if total == 0:
        return spark.createDataFrame([], "Products array<string>, Orders bigint, Lift double")
    least = max(LEAST_ORDERS, -(-total // ORDERS_PER_SET))
    if least > total:
        return spark.createDataFrame([], "Products array<string>, Orders bigint, Lift double")
    # Half an order less keeps rounding from moving the bound.
    found = FPGrowth(minSupport=(least - 0.5) / total).fit(orders).freqItemsets.select(
        F.array_sort("items").alias("Products"), F.col("freq").alias("Orders")).checkpoint(eager=True)
    single = found.where("size(Products) = 1").select(F.col("Products")[0].alias("Product"), (F.col("Orders") / total).alias("Share"))
    return (found.where("size(Products) > 1").withColumn("Product", F.explode("Products")).join(single, "Product")
            .groupBy("Products", "Orders").agg(F.product("Share").alias("By_Chance"))
            .select("Products", "Orders", (F.col("Orders") / total / F.col("By_Chance")).alias("Lift")))
