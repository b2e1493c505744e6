"""Date keys, calendar attributes and durations. None of them depends on the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

UNDATED_MONTH = -1
SUNDAY, SATURDAY = 1, 7


def timestamp_ntz_literal(moment: date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal (midnight for a date), avoiding a plain literal's two time zone conversions."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def date_key(moment: Column) -> Column:
    """Compute the yyyyMMdd integer date key, avoiding a join to the date dimension."""
    day = moment.cast("date")
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def date_of_key(key: Column) -> Column:
    """Convert a yyyyMMdd key to a date. Null keys and the negative keys of special members return null."""
    return F.when(
        key > 0,
        F.make_date(
            (key / 10000).cast("int"), (key / 100).cast("int") % 100, key % 100
        ),
    )


def month_of_key(key: Column) -> Column:
    """Return the yyyyMM month of a yyyyMMdd key, or ``UNDATED_MONTH`` if the key does not represent a date."""
    return F.when(key > 0, (key / 100).cast("int")).otherwise(UNDATED_MONTH)


def calendar_attributes(day: Column) -> dict[str, Column]:
    """Return a date's calendar attributes by column name, with full English names and weeks starting on Sunday."""
    return {
        "day_of_week": F.dayofweek(day),
        "day_name": F.date_format(day, "EEEE"),
        "day_of_month": F.dayofmonth(day),
        "month_number": F.month(day),
        "month_name": F.date_format(day, "MMMM"),
        "quarter": F.quarter(day),
        "year": F.year(day),
        "is_weekend": F.dayofweek(day).isin(SUNDAY, SATURDAY).cast("int"),
    }


def each_day(first: Column, last: Column) -> Column:
    """Generate one row per date from ``first`` to ``last`` inclusive, or only ``first`` if ``last`` is earlier."""
    return F.explode(F.sequence(first, F.greatest(first, last)))


def calendar_days(start: Column, end: Column) -> Column:
    """Return the difference in calendar days, ignoring the time of day."""
    return F.datediff(end.cast("date"), start.cast("date"))


def elapsed_days(start: Column, end: Column) -> Column:
    """Count 24-hour periods between two ``timestamp_ntz`` values, rounding down: minus one hour gives -1."""
    days = calendar_days(start, end)
    return days - (start + F.make_dt_interval(days) > end).cast("int")


def elapsed_hours(start: Column, end: Column) -> Column:
    """Return the wall-clock time between two ``timestamp_ntz`` values in fractional hours."""
    return (end - start).cast("decimal(18,6)").cast("double") / 3600
