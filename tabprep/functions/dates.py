"""Date and interval expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_span(first: Column, last: Column) -> Column:
    """Calendar days between the dates of two timestamps."""
    return F.datediff(F.to_date(last), F.to_date(first))


def month_number(ts: Column) -> Column:
    return F.month(ts)


def month_label(ts: Column) -> Column:
    """English three-letter month and the year, e.g. ``Jan 2023``."""
    return F.date_format(ts, "MMM yyyy")


def seconds_between(first: Column, last: Column) -> Column:
    """Seconds from ``first`` to ``last``, microseconds kept as a fraction.

    Counted on the wall-clock values, so the session time zone (and its
    daylight-saving shifts) does not change the result.
    """
    return F.timestamp_diff("MICROSECOND", first, last) / 1e6


def duration_label(seconds: Column) -> Column:
    """``<D> days <H> hours`` for a duration in seconds, both parts truncated."""
    days = F.floor(seconds / 86400)
    hours = F.floor((seconds - days * 86400) / 3600)
    return F.concat(days.cast("string"), F.lit(" days "), hours.cast("string"), F.lit(" hours"))
