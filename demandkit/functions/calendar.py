"""Calendar expressions: holiday flag, weekday, weekend, month key, strict date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only holiday the demand model knows: 25 December.
HOLIDAY_MONTH = 12
HOLIDAY_DAY = 25


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def holiday_flag(date: Column | str) -> Column:
    """1 on 25 December of any year, else 0 (NULL for a NULL date)."""
    d = _col(date)
    return ((F.month(d) == HOLIDAY_MONTH) & (F.dayofmonth(d) == HOLIDAY_DAY)).cast("int")


def day_of_week(date: Column | str) -> Column:
    """0 for Monday through 6 for Sunday."""
    return F.weekday(_col(date))


def is_weekend(date: Column | str) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return (F.weekday(_col(date)) >= 5).cast("int")


def month_key(date: Column | str) -> Column:
    """The date's year and month written yyyy-MM."""
    return F.date_format(_col(date), "yyyy-MM")


def parse_iso_date(text: Column | str) -> Column:
    """Parse text that, with surrounding spaces removed, is exactly yyyy-MM-dd and a real date.

    Anything else (other layouts, trailing times, impossible days such as
    2024-02-30, empty text, NULL) gives NULL.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
