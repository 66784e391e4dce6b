"""Forecast errors per product and month, kept up to date while sale lines arrive.

The result equals comparing the stored forecasts with the daily units of all
lines received so far: the latest version of a line (latest Received_At, then
larger Batch_ID) replaces the earlier one's contribution. The stream keeps the
daily units; every micro-batch it commits shows in the audit at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.streaming import line_changes


def result(spark: SparkSession, forecasts: DataFrame, state_root: str, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Compared pairs, mean absolute error and mean error (actual less forecast) per product and month.

    Only sale days from ``first_day`` to ``last_day`` count: of other days the
    deliveries may hold just stragglers. Forecasts without units are left out;
    repeated ones all count.
    """
    actual = line_changes.daily_sums(spark, state_root).where(F.col("Date").between(first_day, last_day))
    known = forecasts.where(F.col("Predicted_Units").isNotNull()).select("Date", "Product", "Predicted_Units")
    error = F.col("Units_Sold") - F.col("Predicted_Units")
    return known.join(actual, ["Date", "Product"]).groupBy(
        "Product", F.date_format("Date", "yyyy-MM").alias("Month_Year")).agg(
        F.count(F.lit(1)).alias("Pairs"), F.avg(F.abs(error)).alias("MAE"), F.avg(error).alias("Bias"))


def run(spark: SparkSession, source: str, products: DataFrame, forecasts: DataFrame, state_root: str,
        checkpoint: str, first_day: dt.date, last_day: dt.date, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume the new delivery files under ``source`` and return the audit.

    Running it again with the same folders goes on where it stopped.
    """
    line_changes.consume(spark, source, products, state_root, checkpoint, max_files_per_trigger=max_files_per_trigger)
    return result(spark, forecasts, state_root, first_day, last_day)
