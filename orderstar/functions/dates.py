"""Date parsing and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_iso_date(c: Column) -> Column:
    """Exactly ``yyyy-MM-dd`` naming a real day, else NULL (no time part, no short months)."""
    return F.when(c.rlike(ISO_DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def calendar_parts(d: Column) -> dict[str, Column]:
    """Year, month, quarter and day-of-month attributes of a date column."""
    return {
        "order_year": F.year(d),
        "order_month": F.month(d),
        "order_quarter": F.quarter(d),
        "order_day": F.dayofmonth(d),
    }


def weekday_parts(d: Column) -> dict[str, Column]:
    """Day of week with Monday = 0, the English day name and Weekday/Weekend."""
    dow = F.weekday(d)
    return {
        "order_dayofweek": dow,
        "order_dayname": F.date_format(d, "EEEE"),
        "order_weekday": F.when(dow >= 5, F.lit("Weekend")).otherwise(F.lit("Weekday")),
    }


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def day_counter(d: Column, first: Column) -> Column:
    """Running number of a day: 1 on the first day, going on across months and years."""
    return F.date_diff(d, first) + 1
