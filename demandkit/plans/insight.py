"""Jobs that look behind the daily history: prices charged, subtotals, joint purchases, level shifts, simple forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandkit.operators import levels, prices, sales, smoothing, upsert
from demandkit.operators.features import ROLLING_ROWS
from demandkit.operators.lines import valid_current_lines
from demandkit.plans.horizon import AS_OF, DAYS
from demandkit.plans.load import MERGE_DAILY_HISTORY_SQL, default_location, merge_daily_history
from demandkit.session import checkpoint_dir
from demandkit.sources.tables import DemandTables, replace_table


def _valid_lines(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Columns of the current, valid sale lines under ``root``, all if none is named.

    They are stored in the checkpoint folder for repeated reading.
    """
    checkpoint_dir(spark)
    t = DemandTables(spark, root)
    return valid_current_lines(t.lines(), t.products()).select(*columns or "*").checkpoint(eager=True)


def price_in_effect(spark: SparkSession, root: str) -> DataFrame:
    """Every valid sale line beside the last stored price of its product, to find wrong charges and outdated prices."""
    lines = _valid_lines(spark, root, "Line_ID", "Sale_Date", "Product", "Unit_Price")
    return prices.price_in_effect(lines, DemandTables(spark, root).history())


def price_periods(spark: SparkSession, root: str) -> DataFrame:
    """How long each product kept a price, what it sold meanwhile, and lines charged something else."""
    lines = _valid_lines(spark, root, "Sale_Date", "Product", "Units_Sold", "Unit_Price")
    return prices.price_periods(lines, merge_daily_history(spark, root, valid_lines=lines))


def demand_cube(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue by category, product, channel and month with every subtotal."""
    t = DemandTables(spark, root)
    return sales.demand_cube(valid_current_lines(t.lines(), t.products()), t.products())


def demand_sketches(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store one summary per sale day at ``target``, and answer weeks and months from the stored summaries alone."""
    t = DemandTables(spark, root)
    summaries = sales.day_summaries(valid_current_lines(t.lines(), t.products()))
    return sales.period_report(replace_table(summaries, target or default_location(spark, "demand_summaries")))


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Sets of products that customers often buy in one order."""
    checkpoint_dir(spark)
    t = DemandTables(spark, root)
    return sales.bought_together(valid_current_lines(t.lines(), t.products()))


def history_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every history row that merging the new sale lines added, removed or changed."""
    return upsert.history_changes(DemandTables(spark, root).history(), merge_daily_history(spark, root))


HISTORY_CHANGES_SQL = f"""
SELECT coalesce(n.Record_ID, o.Record_ID) AS Record_ID,
       CASE WHEN o.Record_ID IS NULL THEN 'added' WHEN n.Record_ID IS NULL THEN 'removed' ELSE 'changed' END AS Change,
       coalesce(n.Date, o.Date) AS Date, coalesce(n.Product, o.Product) AS Product,
       o.Units_Sold AS Old_Units_Sold, n.Units_Sold AS New_Units_Sold, o.Unit_Price AS Old_Unit_Price,
       n.Unit_Price AS New_Unit_Price, o.Is_Holiday AS Old_Is_Holiday, n.Is_Holiday AS New_Is_Holiday
FROM demand_history o FULL JOIN ({MERGE_DAILY_HISTORY_SQL}) n ON n.Record_ID = o.Record_ID
WHERE o.Record_ID IS NULL OR n.Record_ID IS NULL OR o.Units_Sold IS DISTINCT FROM n.Units_Sold
   OR o.Unit_Price IS DISTINCT FROM n.Unit_Price OR o.Is_Holiday IS DISTINCT FROM n.Is_Holiday
"""


def demand_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a product's usual demand moved to another level."""
    return levels.demand_level_shifts(DemandTables(spark, root).history())


def smoothed_forecast(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge new sale lines into the history, smooth each product's series and store its forecasts for the next 14 days."""
    return _stored_forecast(spark, root, merge_daily_history(spark, root), target)


def _stored_forecast(spark: SparkSession, root: str, history: DataFrame, target: str | None) -> DataFrame:
    forecasts = smoothing.smoothed_forecast(history, DemandTables(spark, root).products(), AS_OF, DAYS, ROLLING_ROWS)
    return replace_table(forecasts, target or default_location(spark, "smoothed_forecast"))


def coherent_forecasts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Forecasts for products, categories and the total that add up, for the next 14 days."""
    checkpoint_dir(spark)
    history = merge_daily_history(spark, root)
    forecasts = _stored_forecast(spark, root, history, target)
    return smoothing.coherent_forecasts(forecasts, history, DemandTables(spark, root).products(), AS_OF, DAYS)
