"""Forecasts by exponential smoothing, and forecasts that add up from products to categories to the total."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.functions.calendar import day_of_week
from demandkit.operators.prices import newest_row_per_day

#: How far each new value moves the smoothed ones towards itself.
STEP = 0.1
_RULE = "Method string, By_Weekday array<double>"


def smooth(values: list[float], weekdays: list[int]) -> tuple[str, list[float]]:
    """Method and forecast per weekday (Monday first) after a series of daily values in order.

    If at least half the values are positive, a level and seven weekday terms
    follow the series ('seasonal'). Otherwise ('rare') the mean size of a sale is
    divided by the mean number of days between sales.
    """
    positive = [at for at, value in enumerate(values) if value > 0]
    if 2 * len(positive) >= len(values):
        level, terms = values[0], [0.0] * 7
        for value, weekday in zip(values[1:], weekdays[1:]):
            move = STEP * (value - level - terms[weekday])
            level += move
            terms[weekday] += move
        return "seasonal", [max(level + term, 0.0) for term in terms]
    if not positive:
        return "rare", [0.0] * 7
    size, gap = values[positive[0]], positive[0] + 1.0
    for before, at in zip(positive, positive[1:]):
        size += STEP * (values[at] - size)
        gap += STEP * (at - before - gap)
    return "rare", [size / gap] * 7


def daily_series(history: DataFrame, as_of: dt.date) -> DataFrame:
    """Product, Date and Units up to ``as_of``: known units, one row per day (the largest Record_ID), returns as 0."""
    known = history.where(F.col("Product").isNotNull() & F.col("Units_Sold").isNotNull() & (F.col("Date") <= F.lit(as_of)))
    return newest_row_per_day(known.select("Record_ID", "Product", "Date", "Units_Sold")).select(
        "Product", "Date", F.greatest("Units_Sold", F.lit(0)).cast("double").alias("Units"))


def smoothed(series: DataFrame, keys: list[str]) -> DataFrame:
    """``Method`` and ``By_Weekday`` (forecasts, Monday first) for each series named by ``keys``.

    ``series`` has ``Date`` and ``Units``, one row per key and day, so a task
    holds no more than one key's days.
    """
    def fold(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("Date")
        method, forecasts = smooth(days["Units"].tolist(), days["Weekday"].tolist())
        return days[keys].head(1).assign(Method=method, By_Weekday=[forecasts])

    types = ", ".join(f"{key} string" for key in keys)
    return (series.select(*keys, "Date", "Units", day_of_week("Date").alias("Weekday"))
            .groupBy(*keys).applyInPandas(fold, f"{types}, {_RULE}"))


def ahead(rules: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """Each rule's forecast for the ``days`` days after ``as_of``, as ``Date`` and ``Forecast``."""
    dates = F.sequence(F.lit(as_of + dt.timedelta(days=1)), F.lit(as_of + dt.timedelta(days=days)))
    return rules.withColumn("Date", F.explode(dates)).withColumn(
        "Forecast", F.get("By_Weekday", day_of_week("Date"))).drop("By_Weekday")


def smoothed_forecast(history: DataFrame, products: DataFrame, as_of: dt.date, days: int, least_rows: int) -> DataFrame:
    """Forecasts of every catalogue product with ``least_rows`` known rows for the days ahead that it is still on sale."""
    known = history.where(F.col("Units_Sold").isNotNull() & (F.col("Date") <= F.lit(as_of))).groupBy("Product").agg(
        F.count(F.lit(1)).alias("Known_Rows")).where(F.col("Known_Rows") >= least_rows)
    planned = products.join(known, "Product", "left_semi").select("Product", "Retired_Date")
    series = daily_series(history, as_of).join(planned, "Product", "left_semi")
    return ahead(smoothed(series, ["Product"]), as_of, days).join(planned, "Product").where(
        F.col("Retired_Date").isNull() | (F.col("Retired_Date") >= F.col("Date"))).select(
        "Product", "Date", "Method", "Forecast")


def reconcile(base: DataFrame) -> DataFrame:
    """Adjust forecasts as little as possible so that products add up to categories and these to the total.

    ``base`` has ``Date``, ``Level`` ('product', 'category' or 'total'), ``Category``,
    ``Product`` and ``Base``. The result adds ``Forecast`` with the smallest sum of
    squared differences from ``Base``. The least squares are solved by sums along
    the tree: a category's sum is drawn to its own base with weight 1 and to its
    n products' with weight 1/n, and the same holds one level up.
    """
    products = base.where("Level = 'product'").groupBy("Date", "Category").agg(
        F.sum("Base").alias("Below"), F.count(F.lit(1)).alias("N"))
    own = base.where("Level = 'category'").select("Date", F.col("Category").alias("__c"), F.col("Base").alias("Own"))
    same = (F.col("p.Date") == F.col("c.Date")) & F.col("Category").eqNullSafe(F.col("__c"))
    # Give is how much a category moves when the total asks for one unit more from a single category.
    categories = products.alias("p").join(own.alias("c"), same).select(
        "p.Date", "Category", "Below", "N", (F.col("N") / (F.col("N") + 1)).alias("Give"),
        ((F.col("Below") + F.col("N") * F.col("Own")) / (F.col("N") + 1)).alias("Drawn"))
    total = base.where("Level = 'total'").select("Date", F.col("Base").alias("Own"))
    totals = categories.groupBy("Date").agg(F.sum("Drawn").alias("All_Drawn"), F.sum("Give").alias("All_Give")).join(
        total, "Date").select("Date", "All_Drawn", "All_Give",
                              ((F.col("All_Drawn") + F.col("All_Give") * F.col("Own")) / (F.col("All_Give") + 1)).alias("Total"))
    settled = categories.join(totals, "Date").select(
        "Date", F.col("Category").alias("__c"), "Below", "N", "Total",
        (F.col("Drawn") + (F.col("Total") - F.col("All_Drawn")) * F.col("Give") / F.col("All_Give")).alias("Sum"))
    inside = base.where("Level <> 'total'").alias("b").join(
        settled.alias("s"), (F.col("b.Date") == F.col("s.Date")) & F.col("Category").eqNullSafe(F.col("__c"))).select(
        "b.*", F.when(F.col("Level") == "category", F.col("Sum")).otherwise(
            F.col("Base") + (F.col("Sum") - F.col("Below")) / F.col("N")).alias("Forecast"))
    return inside.unionByName(base.where("Level = 'total'").join(totals.select("Date", F.col("Total").alias("Forecast")), "Date"))


def coherent_forecasts(forecasts: DataFrame, history: DataFrame, products: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """Forecasts of products, categories and the total that add up, for products with a forecast on all days.

    ``forecasts`` comes from ``smoothed_forecast``. Categories and the total are
    smoothed by the same rule on the sums of their products' series; products
    without a category form one of their own.
    """
    full = forecasts.groupBy("Product").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == days)
    members = products.join(full, "Product", "left_semi").select("Product", "Category").checkpoint(eager=True)
    series = daily_series(history, as_of).join(members, "Product").groupBy("Category", "Date").agg(F.sum("Units").alias("Units"))
    series = series.checkpoint(eager=True)
    total = series.groupBy(F.lit("total").alias("Level"), "Date").agg(F.sum("Units").alias("Units"))
    level = lambda name: F.lit(name).alias("Level")
    nothing = F.lit(None).cast("string")
    base = forecasts.join(members, "Product").select("Date", level("product"), "Category", "Product", F.col("Forecast").alias("Base"))
    base = base.unionByName(ahead(smoothed(series, ["Category"]), as_of, days).select(
        "Date", level("category"), "Category", nothing.alias("Product"), F.col("Forecast").alias("Base")))
    base = base.unionByName(ahead(smoothed(total, ["Level"]), as_of, days).select(
        "Date", "Level", nothing.alias("Category"), nothing.alias("Product"), F.col("Forecast").alias("Base")))
    return reconcile(base.checkpoint(eager=True)).select("Date", "Level", "Category", "Product", "Base", "Forecast")
