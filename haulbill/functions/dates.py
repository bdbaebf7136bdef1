"""Calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def month_start(d: Column | str) -> Column:
    """First day of the month of a date, as a date."""
    return F.trunc(F.col(d) if isinstance(d, str) else d, "month")


def us_date(d: Column) -> Column:
    """A date as MM/DD/YYYY text."""
    return F.date_format(d, "MM/dd/yyyy")


def period_text(first: Column, last: Column) -> Column:
    """'MM/DD/YYYY to MM/DD/YYYY'; NULL when either end is NULL."""
    return F.concat(us_date(first), F.lit(" to "), us_date(last))


def utc_date(instant: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(instant) / 86_400).cast("int"))


def utc_hour(instant: Column | str) -> Column:
    """A timestamp cut to its UTC hour, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(instant) / 3_600) * 3_600)
