"""Sale prices beside the prices stored in the daily history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandkit.operators.lines import CHECKED_LINES_SQL, line_cents

#: A price belongs to a period while it differs from the opening price by at most one in this many parts.
PRICE_TOLERANCE = 20


def newest_row_per_day(history: DataFrame) -> DataFrame:
    """Of the rows that share Product and Date, the one with the largest Record_ID."""
    rest = [c for c in history.columns if c not in ("Product", "Date")]
    newest = history.groupBy("Product", "Date").agg(F.max_by(F.struct(*rest), "Record_ID").alias("__row"))
    return newest.select("Product", "Date", "__row.*")


def price_in_effect(valid_lines: DataFrame, history: DataFrame) -> DataFrame:
    """Each line with the last price stored for its product on or before its sale day.

    The latest Date with a stored price counts, of repeated dates the largest
    Record_ID. Lines without such a row stay, with NULL Stored_Price and
    Price_Date.

    The price is looked up once per product and sale day. Only these pairs and
    the stored prices are put in order; the lines then join on product and day,
    so one product's lines are never brought together in one place.
    """
    stored = history.where(F.col("Product").isNotNull() & F.col("Unit_Price").isNotNull()).select(
        "Record_ID", "Product", "Date", F.struct(F.col("Unit_Price").alias("Stored_Price"), F.col("Date").alias("Price_Date")).alias("Price"))
    days = valid_lines.select("Product", F.col("Sale_Date").alias("Date")).distinct()
    known = newest_row_per_day(stored).select("Product", "Date", "Price").unionByName(days, allowMissingColumns=True)
    # The day's own stored price sorts before the day that asks for it.
    so_far = Window.partitionBy("Product").orderBy("Date", F.col("Price").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    answers = known.select("Product", F.col("Date").alias("Sale_Date"), F.col("Price").isNull().alias("Asked"),
                           F.last("Price", ignorenulls=True).over(so_far).alias("Price")).where("Asked")
    return valid_lines.join(answers, ["Product", "Sale_Date"], "left").select(
        "Line_ID", "Sale_Date", "Product", "Unit_Price", "Price.Stored_Price", "Price.Price_Date")


PRICE_IN_EFFECT_SQL = f"""
WITH v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Line_ID ORDER BY Received_At DESC, Batch_ID DESC) AS rn
                          FROM ({CHECKED_LINES_SQL}) c) t WHERE rn = 1 AND Reason IS NULL),
     p AS (SELECT Product, Date, arg_max(Unit_Price, Record_ID) AS Stored_Price FROM demand_history
           WHERE Product IS NOT NULL AND Unit_Price IS NOT NULL GROUP BY 1, 2)
SELECT v.Line_ID, v.Sale_Date, v.Product, v.Unit_Price, p.Stored_Price, p.Date AS Price_Date
FROM v ASOF LEFT JOIN p ON v.Product = p.Product AND v.Sale_Date >= p.Date
"""


def _apart(cents: Column, opening: Column) -> Column:
    """Whether a price differs from an opening price by more than the tolerance, in whole cents."""
    return F.abs(cents - opening) * PRICE_TOLERANCE > opening


def price_periods(valid_lines: DataFrame, history: DataFrame) -> DataFrame:
    """Periods in which a product kept its price, what it sold meanwhile, and lines charged something else.

    Takes history rows with a product and a price above 0; of repeated dates the
    largest Record_ID. A product's first row opens a period, and so does every row
    whose price is more than 5% off the opening price of the period so far.
    ``Lines`` counts the sale lines dated from the first to the last day of a
    period, ``Off_Price_Lines`` those more than 5% off its price.

    A product's days are folded in order as one array, never longer than the
    calendar; its lines are summed up per day and price before they meet the periods.
    """
    days = newest_row_per_day(history.where(F.col("Product").isNotNull() & (F.col("Unit_Price") > 0))).select(
        "Product", "Date", "Unit_Price", "Units_Sold", (F.col("Unit_Price") * 100).cast("long").alias("Cents"))
    opening = lambda day: F.struct(day["Date"].alias("Opened"), day["Cents"].alias("Cents"))
    openings = days.groupBy("Product").agg(F.array_sort(F.collect_list(F.struct("Date", "Cents"))).alias("Series")).select(
        "Product", F.reduce(
            F.slice("Series", 2, 1 << 30), F.array(opening(F.col("Series")[0])),
            lambda periods, day: F.when(_apart(day["Cents"], F.element_at(periods, -1)["Cents"]),
                                        F.array_append(periods, opening(day))).otherwise(periods)).alias("Openings"))
    opened = F.element_at(F.filter("Openings", lambda o: o["Opened"] <= F.col("Date")), -1)["Opened"]
    periods = days.join(openings, "Product").groupBy("Product", opened.alias("Start_Date")).agg(
        F.max("Date").alias("End_Date"), F.min_by("Unit_Price", "Date").alias("Price"),
        F.count(F.lit(1)).alias("Days"), F.sum("Units_Sold").alias("Units"))

    charged = valid_lines.groupBy("Product", "Sale_Date", line_cents(F.col("Unit_Price")).alias("Cents")).agg(
        F.count(F.lit(1)).alias("Lines"))
    # One row per product and period on the right: each day of sales meets the period that holds it.
    spans = periods.groupBy("Product").agg(F.collect_list(F.struct("Start_Date", "End_Date", "Price")).alias("Periods"))
    held = F.get(F.filter("Periods", lambda p: F.col("Sale_Date").between(p["Start_Date"], p["End_Date"])), F.lit(0))
    counted = charged.join(spans, "Product").select("Product", "Cents", "Lines", held.alias("Period")).where(
        "Period IS NOT NULL").groupBy("Product", "Period.Start_Date").agg(
        F.sum("Lines").alias("Lines"),
        F.sum(F.when(_apart(F.col("Cents"), (F.col("Period.Price") * 100).cast("long")), F.col("Lines")).otherwise(0))
        .alias("Off_Price_Lines"))
    return periods.join(counted, ["Product", "Start_Date"], "left").fillna(0, ["Lines", "Off_Price_Lines"]).select(
        "Product", "Start_Date", "End_Date", "Price", "Days", "Units", "Lines", "Off_Price_Lines")
