"""Streaming daily demand from arriving sale lines.

Only the earliest-arriving row of each Line_ID counts (ties: smaller
Batch_ID); redeliveries and later corrections are ignored. That row must pass
every load rule, and it is set aside as late, not counted, when it arrives at
or after midnight starting the third day after its sale day (more than 48
hours after the sale day ends).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.streaming import line_changes

# A line is late from this many days after the start of its sale day.
LATE_AFTER_DAYS = 3


def late_column() -> Column:
    return F.col("Received_At") >= F.to_timestamp_ntz(F.date_add("Sale_Date", LATE_AFTER_DAYS))


def result(spark: SparkSession, state_root: str) -> DataFrame:
    """Daily units and line counts per (Date, Product) over all deliveries consumed so far."""
    return line_changes.daily_sums(spark, state_root).select("Date", "Product", "Units_Sold", "Line_Count")


def run(spark: SparkSession, source: str, products: DataFrame, state_root: str, checkpoint: str,
        max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume the new delivery files under ``source`` and return the daily result.

    Running it again with the same folders goes on where it stopped.
    ``line_changes.late_lines`` lists the lines set aside.
    """
    line_changes.consume(spark, source, products, state_root, checkpoint, latest=False, late=late_column(),
                         max_files_per_trigger=max_files_per_trigger)
    return result(spark, state_root)
