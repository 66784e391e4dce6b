"""Report jobs over the stored tables.

Each function reads the tables it needs from ``root`` (a folder holding
``demand_history.parquet``, ``demand_predictions.parquet``,
``demand_lines.parquet`` and ``products.parquet``, plain or versioned) with
their declared schemas and returns the report as a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.operators import audit, calendars, features, history, lines, predictions
from demandkit.operators.numbering import with_consecutive_ids
from demandkit.sources.tables import DemandTables

# The audit view's standard selection: the best-selling product over the
# summer quarter before the raw-line feed starts.
AUDIT_PRODUCT = "Kestrune Insulated Bottle 750 ml"
AUDIT_MONTHS = ("2024-06", "2024-07", "2024-08")

# The planning calendar: two full years.
CALENDAR_START = dt.date(2023, 1, 1)
CALENDAR_DAYS = 731


def _t(spark: SparkSession, root: str) -> DemandTables:
    return DemandTables(spark, root)


# History ---------------------------------------------------------------

def scan_history(spark: SparkSession, root: str) -> DataFrame:
    """Every history row and column, read with the declared schema."""
    return history.scan_history(_t(spark, root).history())


def training_extract(spark: SparkSession, root: str) -> DataFrame:
    """The four modelling columns of every history row (date, product, units, holiday flag)."""
    return history.training_extract(_t(spark, root).history())


def record_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of history rows, to verify a load."""
    return history.record_count(_t(spark, root).history())


def history_range(spark: SparkSession, root: str) -> DataFrame:
    """First and last history date, to check the covered span."""
    return history.history_range(_t(spark, root).history())


def volume_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Rows and total units per product."""
    return history.volume_by_product(_t(spark, root).history())


def demand_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Integer average and peak daily units per product."""
    return history.demand_by_product(_t(spark, root).history())


def demand_by_holiday(spark: SparkSession, root: str) -> DataFrame:
    """Row count and integer average units on holiday and non-holiday rows."""
    return history.demand_by_holiday(_t(spark, root).history())


def top_sales_days(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k history rows with the most units sold."""
    return history.top_sales_days(_t(spark, root).history(), k)


def average_price(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted average unit price per product, exact to six decimals."""
    return history.average_price(_t(spark, root).history())


def monthly_demand(spark: SparkSession, root: str) -> DataFrame:
    """Total units per calendar month over all products."""
    return history.monthly_demand(_t(spark, root).history())


def revenue_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Exact revenue (units times price) per product, highest first."""
    return history.revenue_by_product(_t(spark, root).history())


def bottom_products(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k products with the lowest total units."""
    return history.bottom_products(_t(spark, root).history(), k)


def price_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Sample standard deviation of the unit price per product."""
    return history.price_volatility(_t(spark, root).history())


def null_units_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of history rows with missing units."""
    return history.null_units_count(_t(spark, root).history())


def holiday_effect_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Floating average units per product on holiday and non-holiday days."""
    return history.holiday_effect_by_product(_t(spark, root).history())


def demand_spikes(spark: SparkSession, root: str, factor: float = 1.5) -> DataFrame:
    """Days on which a product sold more than ``factor`` times its integer average."""
    return history.demand_spikes(_t(spark, root).history(), factor)


def month_over_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly units per product beside its previous month with sales."""
    return history.month_over_month(_t(spark, root).history())


def demand_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Coefficient of variation of daily units per product, most predictable first."""
    return history.demand_volatility(_t(spark, root).history())


def history_date_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Calendar days missing inside each product's recorded span."""
    return history.history_date_gaps(_t(spark, root).history())


def weekend_effect_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Rows and average units per product on weekends versus weekdays."""
    return history.weekend_effect_by_product(_t(spark, root).history())


def holiday_flags(spark: SparkSession, root: str) -> DataFrame:
    """The holiday flag recomputed from each history row's date."""
    return history.holiday_flags(_t(spark, root).history())


def history_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of missing values, repeated keys, bad flags and long names."""
    return history.history_quality_report(_t(spark, root).history())


def approx_demand_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily units per product."""
    return history.approx_demand_quantiles(_t(spark, root).history())


def assign_record_ids(spark: SparkSession, root: str) -> DataFrame:
    """Renumber history 1..N by Date, then Product (code point, NULL first), then old Record_ID."""
    h = _t(spark, root).history().select("Record_ID", "Date", "Product")
    order = [F.col("Date").asc_nulls_first(), F.col("Product").asc_nulls_first(), F.col("Record_ID").asc()]
    return with_consecutive_ids(h, order, "New_Record_ID").select("Record_ID", "New_Record_ID")


ASSIGN_RECORD_IDS_SQL = """
SELECT Record_ID, row_number() OVER (ORDER BY Date, Product NULLS FIRST, Record_ID) AS New_Record_ID
FROM demand_history
"""


# Features --------------------------------------------------------------

def ordered_series(spark: SparkSession, root: str) -> DataFrame:
    """Each history row's position in its product's date-ordered series."""
    return features.ordered_series(_t(spark, root).history())


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Units sold 1, 7 and 15 rows earlier in the same product's series."""
    return features.lag_features(_t(spark, root).history())


def rolling_mean_feature(spark: SparkSession, root: str) -> DataFrame:
    """Mean units of the 15 preceding rows of the same product's series."""
    return features.rolling_mean_feature(_t(spark, root).history())


def complete_feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """History rows whose modelling inputs and window features are all present."""
    return features.complete_feature_rows(_t(spark, root).history())


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Month, weekday (Monday = 0) and weekend flag of every history row."""
    return features.calendar_features(_t(spark, root).history())


def product_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Each feature row's product as a position in the sorted product list."""
    return features.product_indicators(_t(spark, root).history())


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The full modelling table: label, flags, lags, rolling mean, calendar fields, product code."""
    return features.feature_table(_t(spark, root).history())


# Calendars -------------------------------------------------------------

def calendar_grid(spark: SparkSession, root: str, start: dt.date = CALENDAR_START,
                  days: int = CALENDAR_DAYS) -> DataFrame:
    """One row per catalogue product and day of the planning calendar."""
    return calendars.calendar_grid(_t(spark, root).products(), start, days)


def calendar_baseline(spark: SparkSession, root: str, start: dt.date = CALENDAR_START,
                      days: int = CALENDAR_DAYS) -> DataFrame:
    """Expected calendar demand for every product-day of the planning calendar."""
    return calendars.calendar_baseline(_t(spark, root).products(), start, days)


# Predictions -----------------------------------------------------------

def preview_predictions(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The first k stored predictions by id, to verify the table is populated."""
    return predictions.preview_predictions(_t(spark, root).predictions(), k)


def forecast_range(spark: SparkSession, root: str) -> DataFrame:
    """First and last forecast date."""
    return predictions.forecast_range(_t(spark, root).predictions())


def prediction_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored predictions per product, to check model coverage."""
    return predictions.prediction_counts(_t(spark, root).predictions())


def predicted_volume(spark: SparkSession, root: str) -> DataFrame:
    """Total predicted units per product, highest first."""
    return predictions.predicted_volume(_t(spark, root).predictions())


def product_forecast(spark: SparkSession, root: str, product: str = AUDIT_PRODUCT) -> DataFrame:
    """One product's forecast series by date."""
    return predictions.product_forecast(_t(spark, root).predictions(), product)


def duplicate_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Date and product pairs holding more than one prediction."""
    return predictions.duplicate_predictions(_t(spark, root).predictions())


def invalid_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of zero or fewer units."""
    return predictions.invalid_predictions(_t(spark, root).predictions())


def last_execution(spark: SparkSession, root: str) -> DataFrame:
    """When predictions were last written."""
    return predictions.last_execution(_t(spark, root).predictions())


def daily_forecast_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total predicted units per forecast date."""
    return predictions.daily_forecast_totals(_t(spark, root).predictions())


def forecast_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Integer average and sample deviation of predicted units per product."""
    return predictions.forecast_distribution(_t(spark, root).predictions())


def horizon_by_product(spark: SparkSession, root: str) -> DataFrame:
    """First and last forecast date per product."""
    return predictions.horizon_by_product(_t(spark, root).predictions())


def incomplete_forecast_dates(spark: SparkSession, root: str) -> DataFrame:
    """Forecast dates with fewer product rows than the table has products."""
    return predictions.incomplete_forecast_dates(_t(spark, root).predictions())


def forecast_variance(spark: SparkSession, root: str) -> DataFrame:
    """Actual beside forecast units and their signed difference, newest first."""
    t = _t(spark, root)
    return predictions.forecast_variance(t.history(), t.predictions())


def orphan_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predictions with no history row of the same date and product."""
    t = _t(spark, root)
    return predictions.orphan_predictions(t.predictions(), t.history())


def clamp_predictions(spark: SparkSession, root: str, floor: int = 0) -> DataFrame:
    """Predictions with negative units raised to ``floor``."""
    return predictions.clamp_predictions(_t(spark, root).predictions(), floor)


def latest_run_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Only the rows written by the latest prediction run."""
    return predictions.latest_run_predictions(_t(spark, root).predictions())


def prediction_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of every integrity check on the predictions."""
    t = _t(spark, root)
    return predictions.prediction_integrity_report(t.predictions(), t.history())


def replenishment_targets(spark: SparkSession, root: str) -> DataFrame:
    """Purchasing target per product: forecast units ahead plus safety stock."""
    t = _t(spark, root)
    return predictions.replenishment_targets(t.predictions(), t.history(), t.products())


# Audit -----------------------------------------------------------------

def actual_vs_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Every actual daily sale beside its stored forecast, with a month key."""
    t = _t(spark, root)
    return audit.actual_vs_forecast(t.history(), t.predictions())


def available_products(spark: SparkSession, root: str) -> DataFrame:
    """Products the audit can be filtered on."""
    return audit.available_products(_t(spark, root).history())


def available_months(spark: SparkSession, root: str) -> DataFrame:
    """Year-months the audit can be filtered on."""
    return audit.available_months(_t(spark, root).history())


def audit_slice(spark: SparkSession, root: str, product: str = AUDIT_PRODUCT,
                months: Sequence[str] | None = AUDIT_MONTHS) -> DataFrame:
    """One product's actual and forecast series over the chosen months."""
    t = _t(spark, root)
    return audit.audit_slice(t.history(), t.predictions(), product, months)


def audit_segments(spark: SparkSession, root: str, product: str = AUDIT_PRODUCT,
                   months: Sequence[str] | None = AUDIT_MONTHS) -> DataFrame:
    """The slice split by position into a training and a validation segment."""
    return audit.audit_segments(audit_slice(spark, root, product, months))


def audit_mae(spark: SparkSession, root: str, product: str = AUDIT_PRODUCT,
              months: Sequence[str] | None = AUDIT_MONTHS) -> DataFrame:
    """Mean absolute error between stored forecasts and actuals over the slice."""
    return audit.audit_mae(audit_slice(spark, root, product, months))


def forecast_coverage_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Share of each product's history days that carry a stored forecast."""
    t = _t(spark, root)
    return audit.forecast_coverage_by_product(t.history(), t.predictions())


def forecast_audit_report(spark: SparkSession, root: str) -> DataFrame:
    """For every product and month: rows, pairs, error and validation cutoff."""
    return audit.forecast_audit_report(actual_vs_forecast(spark, root))


def forecast_accuracy_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Forecast error and bias per product."""
    return audit.forecast_accuracy_by_product(actual_vs_forecast(spark, root))


def forecast_accuracy_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Forecast error and bias per calendar month."""
    return audit.forecast_accuracy_by_month(actual_vs_forecast(spark, root))


# Sale lines ------------------------------------------------------------

def validate_demand_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every raw sale line with its parsed date, trimmed product and failed rule."""
    t = _t(spark, root)
    return lines.validate_demand_lines(t.lines(), t.products())


def dedupe_demand_lines(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every sale line."""
    return lines.dedupe_demand_lines(_t(spark, root).lines())


def daily_demand_from_lines(spark: SparkSession, root: str) -> DataFrame:
    """Current, valid sale lines rolled up per sale day and product."""
    t = _t(spark, root)
    return lines.daily_demand_from_lines(t.lines(), t.products())


def line_rejections_by_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Rejected sale lines per delivery and failed rule."""
    t = _t(spark, root)
    return lines.line_rejections_by_delivery(t.lines(), t.products())


def channel_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly lines, units, revenue and unit share per sales channel."""
    t = _t(spark, root)
    return lines.channel_mix_by_month(t.lines(), t.products())


def late_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Per sale day: distinct lines, late lines and the worst arrival delay."""
    return lines.late_line_report(_t(spark, root).lines())


def approx_daily_distinct_products(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct products and orders per sale day."""
    return lines.approx_daily_distinct_products(_t(spark, root).lines())


def unknown_product_rows(spark: SparkSession, root: str) -> DataFrame:
    """Product names in any table that the catalogue does not know."""
    t = _t(spark, root)
    return lines.unknown_product_rows(t.history(), t.predictions(), t.lines(), t.products())
