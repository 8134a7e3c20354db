"""Market conventions: bid/ask pricing, trading hours, sessions and product symbols."""

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    create_map,
    date_sub,
    get,
    greatest,
    hour,
    lit,
    split,
    substring_index,
    timestamp_add,
    try_element_at,
)

from tickwright.functions.numbers import round_to_scale

DEFAULT_DIGITS = 5

# UTC hours of the FX market's Friday close, Sunday open and daily session start.
FRIDAY_CLOSE_HOUR = 23
SUNDAY_OPEN_HOUR = 21
SESSION_START_HOUR = 22

_FRIDAY, _SUNDAY = 4, 6


def mid_price(ask: Column, bid: Column, scale: Column) -> Column:
    """Return the bid/ask midpoint rounded to the instrument's precision, where `scale` is `10 ** digits`."""
    return round_to_scale((ask + bid) / 2, scale)


def spread(ask: Column, bid: Column) -> Column:
    """Return the absolute bid/ask spread, which is positive even for a crossed book."""
    return F.abs(ask - bid)


def is_market_open(ts: Column) -> Column:
    """Return whether the FX market is open at `ts`. It has no holidays, so every week has 122 trading hours."""
    hour_of_week = F.weekday(ts) * 24 + hour(ts)
    return (hour_of_week < _FRIDAY * 24 + FRIDAY_CLOSE_HOUR) | (
        hour_of_week >= _SUNDAY * 24 + SUNDAY_OPEN_HOUR
    )


def session_offset_hours(start_hour: int) -> int:
    """Return the offset in hours from 00:00 on the session date to the session start; never positive."""
    if not 0 <= start_hour <= 23:
        raise ValueError(f"A session starts at an hour from 0 to 23, not {start_hour}.")
    return -(-start_hour % 24)


def session_date(ts: Column, start_hour: int = SESSION_START_HOUR) -> Column:
    """Return the end date of the session containing `ts`."""
    return timestamp_add("HOUR", lit(-session_offset_hours(start_hour)), ts).cast(
        "date"
    )


def latest_business_day(day: Column, holidays: Iterable[dt.date] = ()) -> Column:
    """Return the latest weekday on or before `day` that is not a holiday."""
    holiday_set = set(holidays)
    weekday = date_sub(day, greatest(F.weekday(day) - _FRIDAY, lit(0)))
    if not holiday_set:
        return weekday
    rollback_entries = [
        lit(date)
        for holiday in sorted(holiday_set)
        for date in (holiday, _roll_back_to_business_day(holiday, holiday_set))
    ]
    return coalesce(try_element_at(create_map(*rollback_entries), weekday), weekday)


def ticker_of(symbol: Column) -> Column:
    """Extract the part of a product symbol before the first dot."""
    return substring_index(symbol, ".", 1)


def risk_suffix_of(symbol: Column) -> Column:
    """Extract the part of a product symbol after the first dot; null if there is no dot."""
    return get(split(symbol, r"\.", 2), 1)


def _roll_back_to_business_day(day: dt.date, holidays: set[dt.date]) -> dt.date:
    while day in holidays or day.weekday() > _FRIDAY:
        day -= dt.timedelta(days=1)
    return day
