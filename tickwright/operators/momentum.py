"""Momentum strategies: select the top-gaining products and backtest the resulting portfolios.

The signal for period t is the growth up to period t-1, and the payoff is the return of period t+1; the return of t
itself is skipped. Selection is all or nothing: if fewer than n products gained, no positions are held.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    log,
    row_number,
)

from tickwright.operators.panel import build_shared_calendar
from tickwright.operators.periods import (
    TIMEFRAMES,
    build_period_calendar,
    get_period_closes,
    shift_by_periods,
)
from tickwright.operators.rows import (
    explode_variants,
    explode_matching_labels,
    explode_values,
    top_n,
)
from tickwright.workspace import materialize

TRADING_COST = 0.002


@dataclass(frozen=True)
class Strategy:
    """A parameter grid with one backtest per timeframe, lookback and portfolio size.

    `cost` is charged per pick and period. The reported cumulative return is clipped at `floor`, but can recover.
    `signal_lag` is the number of periods from signal to pick, and `payoff_lead` the number from pick to payoff.
    """

    timeframes: Sequence[str] = TIMEFRAMES
    sizes: Sequence[int] = (50,)
    lookbacks: Sequence[int] = (1,)
    cost: float = TRADING_COST
    floor: float | None = -1.0
    signal_lag: int = 1
    payoff_lead: int = 1

    def __post_init__(self) -> None:
        if not self.timeframes or not set(self.timeframes) <= set(TIMEFRAMES):
            raise ValueError(
                f"Timeframes are {', '.join(TIMEFRAMES)}, not {list(self.timeframes)}."
            )
        if min(self.sizes, default=0) < 1 or min(self.lookbacks, default=0) < 1:
            raise ValueError("Portfolio sizes and lookbacks must be at least 1.")


def compute_signals(quotes: DataFrame, strategy: Strategy) -> DataFrame:
    """Compute `past_growth` and `future_growth` ratios per timeframe, lookback, symbol and selection `period_no`.

    `signal_end` is the last day of the period in which the signal ends.
    """
    payoff_offset = strategy.signal_lag + strategy.payoff_lead
    growth_cols = {
        f"growth_{lookback}": col("quote") / shift_by_periods("quote", -lookback)
        for lookback in strategy.lookbacks
    }
    closes = get_period_closes(quotes, strategy.timeframes).withColumns(
        {
            **growth_cols,
            "future_growth": shift_by_periods("quote", payoff_offset)
            / shift_by_periods("quote", payoff_offset - 1),
        }
    )
    variants = {
        lookback: {"past_growth": col(f"growth_{lookback}")}
        for lookback in strategy.lookbacks
    }
    return explode_variants(closes, "lookback", variants).select(
        "timeframe",
        "lookback",
        (col("period_no") + strategy.signal_lag).alias("period_no"),
        "symbol",
        col("period_end").alias("signal_end"),
        "past_growth",
        "future_growth",
    )


def select_picks(
    quotes: DataFrame, timeframe: str, size: int, cost: float = TRADING_COST
) -> DataFrame:
    """Return one row per period and pick, with its rank, past and future log returns and portfolio contribution."""
    keys = ["period_no", "timeframe"]
    ranked = _select_top_gainers(
        compute_signals(quotes, Strategy([timeframe], [size])), keys, size
    )
    future_return = log("future_growth")
    return (
        ranked.withColumn("risers", count("*").over(Window.partitionBy(*keys)))
        .filter(col("risers") == size)
        .join(broadcast(build_period_calendar(quotes, [timeframe])), keys)
        .select(
            "period_end",
            "symbol",
            "pick_rank",
            log("past_growth").alias("past_return"),
            future_return.alias("future_return"),
            (future_return / size).alias("gross_return"),
            ((future_return - _log_cost(cost)) / size).alias("net_return"),
        )
    )


def select_latest_picks(quotes: DataFrame, size: int) -> DataFrame:
    """Return the daily picks for the last calendar date, if any. Only the last three dates are ranked."""
    last_dates = build_shared_calendar(quotes).filter(
        col("day_no") >= col("last_day_no") - 2
    )
    return select_picks(
        materialize(quotes.join(last_dates, "quote_date", "left_semi")), "D", size
    )


def rank_most_picked(all_picks: DataFrame, limit: int) -> DataFrame:
    """Return the most frequently picked symbols with their rank in `place`, breaking ties by ascending symbol."""
    sort_cols = [desc("times_picked"), "symbol"]
    top_symbols = (
        all_picks.groupBy("symbol")
        .agg(count("*").alias("times_picked"))
        .orderBy(*sort_cols)
        .limit(limit)
    )
    return top_symbols.select(
        "symbol",
        row_number().over(Window.orderBy(*sort_cols)).alias("place"),
        "times_picked",
    )


def run_backtest(
    quotes: DataFrame,
    strategy: Strategy,
    universes: Mapping[str, DataFrame | None] | None = None,
) -> DataFrame:
    """Compute `period_return` and `cumulative_return` per timeframe, lookback, `top_n` and period.

    `universes` maps names to DataFrames of eligible symbols (None for all symbols) and adds a `universe` column.

    Products are ranked once for all portfolio sizes: the running sum of returns through rank n gives the result for
    size n, and that rank exists only if n products gained. A pick with no payoff contributes no return or cost.
    """
    run_keys = ["timeframe", "lookback"]
    candidates = compute_signals(quotes, strategy)
    periods = explode_values(
        build_period_calendar(quotes, strategy.timeframes),
        "lookback",
        strategy.lookbacks,
    )
    if universes:
        run_keys.append("universe")
        candidates = _explode_by_universe(candidates, universes)
        periods = explode_values(periods, "universe", universes)

    keys = ["period_no", *run_keys]
    rank_window = (
        Window.partitionBy(*keys)
        .orderBy("pick_rank")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    period_return = F.sum(log("future_growth") - _log_cost(strategy.cost)).over(
        rank_window
    ) / col("pick_rank")
    portfolio_returns = (
        _select_top_gainers(candidates, keys, max(strategy.sizes))
        .select(
            *keys, col("pick_rank").alias("top_n"), period_return.alias("period_return")
        )
        .filter(col("top_n").isin(list(strategy.sizes)))
    )

    cumulative_window = (
        Window.partitionBy(*run_keys, "top_n")
        .orderBy("period_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_return = greatest(
        F.sum("period_return").over(cumulative_window), lit(strategy.floor)
    )
    return (
        explode_values(periods, "top_n", strategy.sizes)
        .join(portfolio_returns, [*keys, "top_n"], "left")
        .withColumn("period_return", coalesce("period_return", lit(0.0)))
        .select(
            *run_keys,
            "top_n",
            "period_end",
            "period_return",
            cumulative_return.alias("cumulative_return"),
        )
    )


def _log_cost(cost: float) -> Column:
    return log(lit(1 + cost))


def _select_top_gainers(
    candidates: DataFrame, keys: Sequence[str], size: int
) -> DataFrame:
    return top_n(
        candidates.filter(col("past_growth") > 1),
        keys,
        [desc("past_growth"), "symbol"],
        size,
        "pick_rank",
    )


def _explode_by_universe(
    candidates: DataFrame, universes: Mapping[str, DataFrame | None]
) -> DataFrame:
    is_member = dict.fromkeys(universes, lit(True))
    for index, (name, members) in enumerate(universes.items()):
        if members is not None:
            flags = members.select(
                "symbol", lit(True).alias(f"member_{index}")
            ).distinct()
            candidates, is_member[name] = candidates.join(flags, "symbol", "left"), col(
                f"member_{index}"
            )
    return explode_matching_labels(candidates, "universe", is_member)
