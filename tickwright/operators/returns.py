"""Compute returns from daily quotes. Shifts use the calendar shared by all symbols rather than row offsets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    lag,
    lead,
    lit,
    log,
    max_by,
    min_by,
    product,
    when,
)

from tickwright.operators import panel
from tickwright.operators.periods import get_period_closes, shift_by_periods
from tickwright.operators.rows import explode_variants

LOOKBACK_MONTHS = (1, 3, 6, 12)


def growth_ratio() -> Column:
    """Return the ratio of each quote to the symbol's previous quote, regardless of any gap between them."""
    return col("quote") / lag("quote").over(panel.symbol_date_window())


def log_return() -> Column:
    """Compute the log return since the previous calendar date, or null if that date has no quote.

    Apply to the output of `with_calendar_index`.
    """
    return when(
        lag("day_no").over(panel.symbol_date_window()) == col("day_no") - 1,
        log(growth_ratio()),
    )


def compound_returns(simple_return: Column, window: WindowSpec) -> Column:
    """Compute the cumulative product of (1 + return), minus 1, ignoring nulls."""
    return (
        product(1 + simple_return).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - 1
    )


def compute_log_returns(quotes: DataFrame, shift: int = 0) -> DataFrame:
    """Compute non-null daily log returns, shifted forward by `shift` dates on the shared calendar.

    A positive shift gives past returns and a negative one future returns. Rows shifted off the calendar are dropped.
    """
    returns = (
        panel.with_calendar_index(quotes)
        .withColumn("log_return", log_return())
        .filter(col("log_return").isNotNull())
    )
    if shift:
        shifted = returns.select(
            "symbol", "log_return", (col("day_no") + shift).alias("day_no")
        )
        returns = shifted.join(panel.build_shared_calendar(quotes), "day_no")
    return returns.select(*panel.QUOTE_KEYS, "log_return")


def build_return_features(quotes: DataFrame) -> DataFrame:
    """Return the quote and the current, previous and next log returns for dates where any of them is non-null.

    This includes the date after a run of consecutive quotes, which has only a past return.
    """
    day_no = col("day_no")
    window = panel.symbol_date_window()
    returns = panel.with_calendar_index(quotes).withColumn("log_return", log_return())
    features = returns.withColumns(
        {
            "past_return": when(
                col("log_return").isNotNull(), lag("log_return").over(window)
            ),
            "future_return": lead("log_return").over(window),
        }
    )
    is_run_end = col("log_return").isNotNull() & col("future_return").isNull()
    is_quote_day = col("days_after") == 0
    expanded = panel.explode_calendar_days(
        features,
        panel.build_shared_calendar(quotes),
        day_no,
        day_no + is_run_end.cast("int"),
    )
    return expanded.select(
        *panel.QUOTE_KEYS,
        when(is_quote_day, col("quote")).alias("quote"),
        when(is_quote_day, col("log_return")).alias("log_return"),
        when(is_quote_day, col("past_return"))
        .otherwise(col("log_return"))
        .alias("past_return"),
        when(is_quote_day, col("future_return")).alias("future_return"),
    )


def compute_simple_returns(quotes: DataFrame) -> DataFrame:
    """Compute simple and compounded returns from each symbol's first quote to the end of the calendar.

    The simple return is 0 during gaps and after the last quote. The first return after a gap covers the whole gap.
    """
    returns = (
        panel.with_calendar_index(quotes)
        .withColumn("simple_return", growth_ratio() - 1)
        .withColumn(
            "compounded_return",
            compound_returns(col("simple_return"), panel.symbol_date_window()),
        )
    )
    calendar = panel.build_shared_calendar(quotes)
    expanded = panel.explode_calendar_days(
        returns, calendar, col("day_no"), panel.day_before_next_quote()
    )
    zero_if_filled = when(col("days_after") > 0, 0.0)
    return expanded.select(
        *panel.QUOTE_KEYS,
        coalesce(zero_if_filled, "simple_return").alias("simple_return"),
        coalesce("compounded_return", zero_if_filled).alias("compounded_return"),
    )


def compute_momentum_factor(
    quotes: DataFrame, lookbacks: Sequence[int] = LOOKBACK_MONTHS
) -> DataFrame:
    """Compute the log return between monthly closes for each lookback, where both months have a quote."""
    lagged_quotes = {
        f"quote_{months}_before": shift_by_periods("quote", -months)
        for months in lookbacks
    }
    factors = {
        months: {"factor": log(col("quote") / col(name))}
        for months, name in zip(lookbacks, lagged_quotes)
    }
    return (
        explode_variants(
            get_period_closes(quotes, ["M"]).withColumns(lagged_quotes),
            "lookback",
            factors,
        )
        .filter(col("factor").isNotNull())
        .select("symbol", "lookback", "period_end", "factor")
    )


def compute_total_return(quotes: DataFrame) -> DataFrame:
    """Compute each symbol's return since inception in four ways. Only `log_return_sum` omits moves across gaps."""
    first_quote = min_by("quote", "quote_date")
    last_quote = max_by("quote", "quote_date")
    return (
        panel.with_calendar_index(quotes)
        .withColumns({"log_return": log_return(), "growth": growth_ratio()})
        .groupBy("symbol")
        .agg(
            (last_quote / first_quote - 1).alias("price_return"),
            coalesce(F.sum("log_return"), lit(0.0)).alias("log_return_sum"),
            (exp(log(last_quote) - log(first_quote)) - 1).alias("log_as_simple"),
            coalesce(product("growth") - 1, lit(0.0)).alias("compounded_return"),
        )
    )
