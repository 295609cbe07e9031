"""Calendar helpers: calendar days and month labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of(ts: Column) -> Column:
    """The calendar date of a timestamp (or a date)."""
    return F.to_date(ts)


def month_label(d: Column) -> Column:
    """The 'yyyy-MM' label of a date or timestamp; NULL stays NULL."""
    return F.date_format(d, "yyyy-MM")


def months_between_labels(start_label: Column, end_label: Column) -> Column:
    """Whole calendar months from one 'yyyy-MM' label to another."""
    start = F.to_date(F.concat(start_label, F.lit("-01")))
    end = F.to_date(F.concat(end_label, F.lit("-01")))
    return ((F.year(end) - F.year(start)) * 12
            + F.month(end) - F.month(start)).cast("int")


def delay_micros(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (wall-clock timestamps, no zone)."""
    return F.timestamp_diff("MICROSECOND", start, end)
