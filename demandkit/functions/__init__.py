"""Column expressions shared by the operators. All are built-in Spark expressions."""

from demandkit.functions.calendar import (
    day_of_week,
    holiday_flag,
    is_weekend,
    month_key,
    parse_iso_date,
)
from demandkit.functions.stats import int_mean, mean_or_null

__all__ = [
    "day_of_week",
    "holiday_flag",
    "int_mean",
    "is_weekend",
    "mean_or_null",
    "month_key",
    "parse_iso_date",
]
