"""Strict, ANSI-independent typing of the raw text columns.

Each function returns a Column that is NULL exactly when the text is NULL or
fails its format test, and the typed value otherwise. The tests use regular
expressions and ``try_*`` functions only, so the result is the same with
``spark.sql.ansi.enabled`` on or off and in any session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DD HH:MM:SS UTC', the tracker's export format
EVENT_TIME_PATTERN = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) UTC\z"
# an optional minus followed by ASCII digits only
INTEGER_PATTERN = r"\A-?[0-9]+\z"
# digits, an optional fraction, an optional leading minus
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# (start, length) of year, month, day, hour, minute, second in a text matching the pattern
_TIME_FIELDS = ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))


def parse_event_time(c: str | Column) -> Column:
    """UTC timestamp of an exact ``YYYY-MM-DD HH:MM:SS UTC`` text naming a real time.

    One anchored match validates the shape; the fields then sit at fixed
    offsets, so they are cut with ``substring`` rather than six more regex
    evaluations. ``try_make_timestamp`` rejects impossible dates such as the
    31st of November; hours, minutes and seconds are range-checked here.
    """
    text = _col(c)
    year, month, day, hour, minute, second = [F.substring(text, p, n).try_cast("int") for p, n in _TIME_FIELDS]
    ts = F.try_make_timestamp(year, month, day, hour, minute, second, F.lit("UTC"))
    valid = text.rlike(EVENT_TIME_PATTERN) & (hour < 24) & (minute < 60) & (second < 60)
    return F.when(valid, ts)


def parse_int(c: str | Column) -> Column:
    """Signed 32-bit int of a digits-only text; NULL when malformed or out of range."""
    text = _col(c)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_long(c: str | Column) -> Column:
    """Signed 64-bit long of a digits-only text; NULL when malformed or out of range."""
    text = _col(c)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_price(c: str | Column) -> Column:
    """Double of a plain decimal text; NULL otherwise."""
    text = _col(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def utc_date_string(ts: str | Column) -> Column:
    """``yyyy-MM-dd`` of the UTC calendar day of a timestamp, independent of the session zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days).cast("string")
