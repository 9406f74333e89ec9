"""Calendar arithmetic on date and timestamp_ntz columns, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a timestamp_ntz literal. Plain `lit` would interpret it in the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp_ntz to the hour. `date_trunc` would apply the session time zone."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp))


def month_number(date_col: Column) -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_start(month_index: Column) -> Column:
    """Convert a `month_number` value to midnight on the first day of that month."""
    return F.add_months(F.lit("0000-01-01").cast("date"), month_index).cast(
        "timestamp_ntz"
    )


def offset_month_start(month: Column, offset: Column | int) -> Column:
    """Return midnight on the first day of the month `offset` months later (earlier if negative)."""
    return month_start(month_number(month) + offset)
