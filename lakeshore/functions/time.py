"""Calendar buckets and wire-time conversions.

Source times are UTC wall-clock values (`timestamp_ntz`). On the change stream they are
epoch milliseconds, and sometimes ISO-8601 text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def as_of_ts(as_of: str) -> Column:
    """A wall-clock parameter such as '2026-06-17 12:00:00' as a timestamp_ntz literal."""
    return F.lit(as_of).cast("timestamp_ntz")


def day_of(ts: Column | str) -> Column:
    """Calendar date of a wall-clock time."""
    return F.to_date(ts)


def week_of(ts: Column | str) -> Column:
    """The Monday on or before the calendar date of a wall-clock time."""
    return F.trunc(F.to_date(ts), "week")


def month_of(ts: Column | str) -> Column:
    """First day of the month of a wall-clock time; NULL stays NULL."""
    return F.trunc(F.to_date(ts), "month")


# Epoch milliseconds of 0001-01-01 00:00:00.000 and 9999-12-31 23:59:59.999.
FIRST_MILLIS, LAST_MILLIS = -62_135_596_800_000, 253_402_300_799_999


def millis_to_ts(ms: Column) -> Column:
    """Epoch milliseconds -> UTC wall-clock timestamp_ntz (independent of the session zone).

    NULL outside the years 1 to 9999.
    """
    known = F.when(ms.between(FIRST_MILLIS, LAST_MILLIS), ms)
    return F.timestamp_add("MILLISECOND", known, _epoch())


def ts_to_millis(ts: Column | str) -> Column:
    """UTC wall-clock timestamp_ntz -> epoch milliseconds (sub-millisecond digits dropped)."""
    return F.timestamp_diff("MILLISECOND", _epoch(), F.col(ts) if isinstance(ts, str) else ts)


def instant_to_wall(ts: Column | str) -> Column:
    """An instant (timestamp) as UTC wall-clock time; the session zone is pinned to UTC."""
    return (F.col(ts) if isinstance(ts, str) else ts).cast("timestamp_ntz")


def iso_text_to_ts(text: Column) -> Column:
    """ISO-8601 text (with or without zone; no zone means UTC) -> UTC wall-clock time.

    NULL when the text is not a time.
    """
    return F.try_to_timestamp(text).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from start to end, rounded down (negative when end is earlier)."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")
