"""Resample daily quotes to timeframes: `D` (quoted dates), `W` (weeks ending on Friday) and `M` (months).

Periods have a consecutive index shared by all symbols, so shifting by one period never skips over a gap.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    expr,
    first,
    floor,
    last_day,
    lead,
    month,
    posexplode,
    sequence,
    transform,
    trunc,
    unix_date,
    when,
    year,
)

from tickwright.functions.times import week_end
from tickwright.operators.panel import (
    symbol_date_window,
    with_calendar_index,
    aggregate_quote_dates,
)
from tickwright.operators.rows import explode_variants

TIMEFRAMES = ("D", "W", "M")

_PERIOD_ENDS = {"D": lambda day: day, "W": week_end, "M": last_day}

# For small offsets, checking each candidate row with `lead` is faster than using a range frame.
_MAX_PROBE_ROWS = 3


def period_end(day: Column, timeframe: str) -> Column:
    """Return the last calendar day of the period containing `day`."""
    if timeframe not in TIMEFRAMES:
        raise ValueError(f"Timeframes are {', '.join(TIMEFRAMES)}, not {timeframe!r}.")
    return _PERIOD_ENDS[timeframe](day)


def get_period_closes(quotes: DataFrame, timeframes: Sequence[str]) -> DataFrame:
    """Return each symbol's last quote per period, with `timeframe`, `period_end` and `period_no`."""
    daily_quotes = with_calendar_index(quotes) if "D" in timeframes else quotes
    period_ends = {
        timeframe: period_end(col("quote_date"), timeframe) for timeframe in timeframes
    }
    period_cols = {
        name: {"period_end": end, "period_no": _period_no(end, name)}
        for name, end in period_ends.items()
    }
    return (
        explode_variants(
            daily_quotes.withColumn(
                "next_date", lead("quote_date").over(symbol_date_window())
            ),
            "timeframe",
            period_cols,
        )
        .filter(col("next_date").isNull() | (col("next_date") > col("period_end")))
        .select("symbol", "timeframe", "period_end", "quote_date", "quote", "period_no")
    )


def build_period_calendar(quotes: DataFrame, timeframes: Sequence[str]) -> DataFrame:
    """Return all periods from the first quote date to the last. Weekly and monthly periods have no gaps."""
    first_date = array_min("dates")
    last_date = array_max("dates")
    period_ends = {
        "D": col("dates"),
        "W": sequence(
            week_end(first_date), week_end(last_date), expr("interval 7 days")
        ),
        "M": transform(
            sequence(trunc(first_date, "month"), last_date, expr("interval 1 month")),
            last_day,
        ),
    }
    period_no = coalesce(
        *[
            when(col("timeframe") == name, _period_no(col("period_end"), name))
            for name in timeframes
        ]
    )
    return (
        explode_variants(
            aggregate_quote_dates(quotes),
            "timeframe",
            {name: {"ends": period_ends[name]} for name in timeframes},
        )
        .select("timeframe", posexplode("ends").alias("day_no", "period_end"))
        .select("timeframe", period_no.alias("period_no"), "period_end")
    )


def shift_by_periods(column: str, periods: int) -> Column:
    """Return the symbol's value `periods` periods later (earlier if negative), or null if that period is missing.

    Apply to the output of `get_period_closes`.
    """
    if periods == 0:
        return col(column)
    window = Window.partitionBy("symbol", "timeframe").orderBy("period_no")
    if abs(periods) > _MAX_PROBE_ROWS:
        return first(column).over(window.rangeBetween(periods, periods))

    def probe_offset(offset: int) -> Column:
        is_target_period = (
            lead("period_no", offset).over(window) == col("period_no") + periods
        )
        return when(is_target_period, lead(column, offset).over(window))

    return coalesce(*map(probe_offset, range(periods, 0, -1 if periods > 0 else 1)))


def _period_no(end: Column, timeframe: str) -> Column:
    if timeframe == "D":
        return col("day_no")
    return (
        floor(unix_date(end) / 7).cast("int")
        if timeframe == "W"
        else year(end) * 12 + month(end)
    )
