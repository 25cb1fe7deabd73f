"""Calendar expressions and the fixed display orders used by the dashboard."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Survey age groups in display order, youngest first.
AGE_GROUP_ORDER = (
    "18 - 24 years",
    "25 - 34 years",
    "35 - 44 years",
    "45 - 54 years",
    "55 - 64 years",
    "65 years and over",
)


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def weekday_abbr(date: Column | str) -> Column:
    """English three-letter weekday with an initial capital: Mon ... Sun."""
    return F.date_format(_col(date), "EEE")


def month_abbr(date: Column | str) -> Column:
    """English three-letter month name with an initial capital: Jan ... Dec."""
    return F.date_format(_col(date), "MMM")


def month_start(date: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(date), "month")


def local_timestamp(value) -> Column:
    """A TIMESTAMP_NTZ literal (wall-clock time, independent of the session zone)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def day_of_week_sunday0(date: Column | str) -> Column:
    """Day of week counting Sunday as 0 up to Saturday as 6."""
    return F.dayofweek(_col(date)) - 1
