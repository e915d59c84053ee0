"""Invoice time parsing and calendar fields, as zone-free JVM expressions.

Invoice times are wall-clock times with no zone. They are parsed straight into
``timestamp_ntz`` from their digits, so no session time zone or daylight-saving gap can
shift them, and a string that is not exactly one of the accepted layouts, or names a day
that does not exist (February 30, month 13), becomes null instead of failing the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts of a text invoice time: "yyyy-MM-dd HH:mm:ss" and "MM/dd/yyyy HH:mm". This is the latter.
US_LAYOUT = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}\z"

# Full English weekday names, Monday first (ISO day numbers 1 to 7).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def ntz_literal(value: dt.datetime | dt.date | None) -> Column:
    """A zone-free timestamp literal (null for None).

    Built from text, because a Python datetime literal would be read in the driver's
    local time zone before any cast.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _shaped(text: Column, length: int, marks: dict[int, str]) -> Column:
    """Whether ``text`` has this length and these single characters at these places (from 1)."""
    shaped = F.length(text) == length
    for place, mark in marks.items():
        shaped &= F.substring(text, place, 1) == mark
    return shaped


_US_MARKS = {3: "/", 6: "/", 11: " ", 14: ":"}


def is_slashed_time(text: Column) -> Column:
    """Whether ``text`` is written like ``MM/dd/yyyy HH:mm``, valid or not; null for null.

    Length and separators come first, as they spare most other text the regular expression.
    """
    return _shaped(text, 16, _US_MARKS) & text.rlike(US_LAYOUT)


def parse_slashed_time(text: Column, day_first: bool = False) -> Column:
    """Parse ``MM/dd/yyyy HH:mm``, or ``dd/MM/yyyy HH:mm`` with ``day_first``; null when invalid."""
    month, day = (4, 1) if day_first else (1, 4)
    parts = [F.substring(text, *part) for part in ((7, 4), (month, 2), (day, 2))]
    time = F.concat(F.concat_ws("-", *parts), F.substring(text, 11, 6), F.lit(":00"))
    return F.when(_shaped(text, 16, _US_MARKS), time.try_cast("timestamp_ntz"))


def parse_invoice_time(text: Column, day_first: bool = False) -> Column:
    """Parse an invoice time written in either accepted layout; null when invalid.

    Spark's cast reads the fields. It also takes shorter fields, fractions and zones, which the
    places of the separators and a digit at the end rule out. That is much cheaper than a regular
    expression, and cleaning needs the time of every line.
    """
    shaped = _shaped(text, 19, {5: "-", 8: "-", 11: " ", 14: ":", 17: ":"}) & F.substring(text, 19, 1).between("0", "9")
    return F.when(shaped, text.try_cast("timestamp_ntz")).otherwise(parse_slashed_time(text, day_first))


def day_no(ts: Column) -> Column:
    """ISO weekday number: 1 for Monday to 7 for Sunday."""
    return (F.weekday(ts) + 1).cast("int")


def day_name(ts: Column) -> Column:
    """Full English weekday name."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), day_no(ts))


def month_start(ts: Column) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(ts), "month")


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down (not midnights crossed)."""
    seconds = F.timestamp_diff("SECOND", start, end)
    return F.floor(seconds / F.lit(86400)).cast("bigint")
