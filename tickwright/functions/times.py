"""Date and time helpers. Timestamps are `timestamp_ntz` values in UTC, independent of the session time zone."""

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    floor,
    lit,
    next_day,
    pmod,
    timestamp_add,
    trunc,
    try_multiply,
    weekday,
    when,
    window,
)

# A date, a datetime or an ISO 8601 string.
TimeLike = dt.date | str

SECONDS_PER_UNIT = {"s": 1, "m": 60, "h": 3_600, "d": 86_400, "w": 604_800}
CALENDAR_MONTH = "1mn"

# Epoch milliseconds at the start of year 1 and the end of year 9999.
_FIRST_MILLIS = -62_135_596_800_000
_LAST_MILLIS = 253_402_300_799_999
_FIRST_MONDAY_SECONDS = 4 * SECONDS_PER_UNIT["d"]


def time_literal(value: TimeLike) -> Column:
    """Convert a date, datetime or ISO string to a UTC timestamp literal. Naive values are treated as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if getattr(value, "tzinfo", None):
        value = value.astimezone(dt.UTC).replace(tzinfo=None)
    return lit(value.isoformat()).cast("timestamp_ntz")


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp; null outside years 1 to 9999."""
    return timestamp_add(
        "MILLISECOND",
        when(millis.between(_FIRST_MILLIS, _LAST_MILLIS), millis),
        _epoch(),
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; null outside years 1 to 9999."""
    return from_epoch_millis(try_multiply(seconds.cast("long"), lit(1_000)))


def to_epoch_millis(ts: Column) -> Column:
    """Convert a timestamp, or a date at midnight, to epoch milliseconds, rounding down."""
    return floor(_seconds_between(_epoch(), ts.cast("timestamp_ntz")) * 1_000).cast(
        "long"
    )


def millis_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from `start` to `end` in fractional milliseconds."""
    return (_seconds_between(start, end) * 1_000).cast("double")


def hour_start(day: Column, hour: Column) -> Column:
    """Return the timestamp at the start of `hour` on `day`."""
    return timestamp_add("HOUR", hour, day.cast("timestamp_ntz"))


def size_in_seconds(size: str) -> int:
    """Convert a bucket size such as `10s`, `5m`, `4h`, `1d` or `1w` to seconds."""
    match = re.fullmatch(r"([1-9]\d*)([smhdw])", size)
    if not match:
        raise ValueError(
            f"Unknown bucket size {size!r}: expected a count and one of {', '.join(SECONDS_PER_UNIT)}."
        )
    return int(match[1]) * SECONDS_PER_UNIT[match[2]]


def bucket_start(ts: Column, size: str, offset_hours: int = 0) -> Column:
    """Return the inclusive start of the time bucket containing `ts`.

    Buckets align to midnight, weeks start on Monday, and `1mn` is a calendar month. `offset_hours` shifts every
    boundary: with -2, days start at 22:00 and weeks start on Sunday at 22:00.
    """
    if size == CALENDAR_MONTH:
        month = trunc(
            timestamp_add("HOUR", lit(-offset_hours), ts).cast("date"), "month"
        )
        return hour_start(month, lit(offset_hours))
    origin = offset_hours * SECONDS_PER_UNIT["h"] + (
        _FIRST_MONDAY_SECONDS if size.endswith("w") else 0
    )
    seconds = floor(_seconds_between(_epoch(), ts)).cast("long")
    return timestamp_add(
        "SECOND", seconds - pmod(seconds - origin, lit(size_in_seconds(size))), _epoch()
    )


def window_start(ts: Column, size: str) -> Column:
    """Compute `bucket_start` for tick data using integer arithmetic. Spark allows one time window per projection."""
    offset = _FIRST_MONDAY_SECONDS if size.endswith("w") else 0
    return window(
        ts, f"{size_in_seconds(size)} seconds", startTime=f"{offset} seconds"
    )["start"]


def is_weekday(day: Column) -> Column:
    """Return whether `day` falls on Monday to Friday."""
    return weekday(day) < 5


def week_end(day: Column) -> Column:
    """Return the first Friday on or after `day`."""
    return next_day(date_sub(day, 1), "Fri")


def _epoch() -> Column:
    return time_literal("1970-01-01")


def _seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(18,6)")
