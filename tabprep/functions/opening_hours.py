"""Opening hours as text, such as ``пн-чт 11:00–23:00; пт,сб круглосуточно``, read into hours of the week."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEK_HOURS = 7 * 24
# Monday to Sunday.
DAYS = ("пн", "вт", "ср", "чт", "пт", "сб", "вс")
EVERY_DAY, ALL_DAY, BREAK = "ежедневно", "круглосуточно", "перерыв"
_DAY = "(?:" + "|".join(DAYS) + ")"
_RANGE = f"{_DAY}(?:-{_DAY})?"
_TIME = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_SPAN = f"{_TIME}–{_TIME}"
_PART = f"^({EVERY_DAY}|{_RANGE}(?:, ?{_RANGE})*)(?:, ?| )({ALL_DAY}|{_SPAN})(?:, ?{BREAK} ({_SPAN}))?$"


def _minutes(span: Column, at: int) -> Column:
    """Minutes from midnight to the time that begins at character ``at``; null without one."""
    return F.substring(span, at, 2).try_cast("int") * 60 + F.substring(span, at + 3, 2).try_cast("int")


def _until(first: Column, last: Column) -> Column:
    """``last``, or the same time on the next day if it isn't after ``first``."""
    return F.when(last > first, last).otherwise(last + 1440)


def _days(text: Column) -> Column:
    """Day numbers from 0 for Monday; a range may run across Sunday and go on from 7."""
    names = F.array(*map(F.lit, DAYS))

    def days(part: Column) -> Column:
        first, last = (F.array_position(names, F.substring(part, at, 2)).cast("int") - 1 for at in (1, -2))
        return F.sequence(first, F.when(last < first, last + 7).otherwise(last))

    return F.when(text == EVERY_DAY, F.sequence(F.lit(0), F.lit(6))).otherwise(F.flatten(F.transform(F.split(text, ", ?"), days)))


def _part_hours(part: Column) -> Column:
    """Hours of the week at whose start a place is open by one part of the text."""
    span, rest = F.regexp_extract(part, _PART, 2), F.regexp_extract(part, _PART, 3)
    whole = span == ALL_DAY
    opens = F.when(whole, 0).otherwise(_minutes(span, 1))
    closes = F.when(whole, 1440).otherwise(_until(opens, _minutes(span, 7)))
    # A break of a night's opening may begin after midnight.
    pause = F.when(_minutes(rest, 1) < opens, _minutes(rest, 1) + 1440).otherwise(_minutes(rest, 1))
    resumes = _until(pause % 1440, _minutes(rest, 7)) + pause - pause % 1440
    hours = F.filter(F.sequence(F.lit(0), F.lit(47)), lambda h: (h * 60 >= opens) & (h * 60 < closes) & ~F.coalesce(
        (h * 60 >= pause) & (h * 60 < resumes), F.lit(False)))
    return F.flatten(F.transform(_days(F.regexp_extract(part, _PART, 1)), lambda d: F.transform(
        hours, lambda h: (d * 24 + h) % WEEK_HOURS)))


def open_hours(text: Column) -> Column:
    """The hours of the week (0 is Monday's first) at whose start a place is open; null if the text can't be read."""
    parts = F.split(text, " ?; ?")
    return F.when(F.forall(parts, lambda p: p.rlike(_PART)), F.array_distinct(F.flatten(F.transform(parts, _part_hours))))
