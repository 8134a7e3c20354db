"""Queries for momentum research: picks, backtests, parameter sweeps and their evaluation."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators import catalogue, evaluation, momentum, research
from tickwright.operators.momentum import TRADING_COST, Strategy
from tickwright.operators.periods import TIMEFRAMES
from tickwright.operators.returns import LOOKBACK_MONTHS
from tickwright.operators.rows import filter_time_range
from tickwright.plans.defaults import (
    AS_OF,
    RESEARCH_START,
    YEAR_BEFORE,
    read_quotes,
    read_weekday_quotes,
)
from tickwright.sources.tables import read_table
from tickwright.sources.volatility import read_volatility_csv

SWEEP_SIZES = range(10, 101, 5)


def momentum_backtest(
    spark: SparkSession,
    data_dir: str,
    timeframes: Sequence[str] = TIMEFRAMES,
    top_n: int = 50,
    cost: float = TRADING_COST,
) -> DataFrame:
    """Backtest a top-n momentum strategy with trading costs over all products, including deleted ones."""
    strategy = Strategy(timeframes, [top_n], cost=cost)
    return momentum.run_backtest(read_weekday_quotes(spark, data_dir), strategy).drop(
        "lookback", "top_n"
    )


def top_n_sweep(
    spark: SparkSession,
    data_dir: str,
    timeframes: Sequence[str] = TIMEFRAMES,
    sizes: Sequence[int] = SWEEP_SIZES,
    cost: float = TRADING_COST,
) -> DataFrame:
    """Run the momentum backtest for each portfolio size and timeframe."""
    strategy = Strategy(timeframes, sizes, cost=cost)
    return momentum.run_backtest(read_weekday_quotes(spark, data_dir), strategy).drop(
        "lookback"
    )


def lookback_sweep(
    spark: SparkSession,
    data_dir: str,
    lookbacks: Sequence[int] = LOOKBACK_MONTHS,
    sizes: Sequence[int] = (10, 20, 50, 100),
    start: dt.date = RESEARCH_START,
) -> DataFrame:
    """Run the monthly momentum backtest for each lookback and portfolio size, with no trading cost or return floor."""
    strategy = Strategy(["M"], sizes, lookbacks, cost=0.0, floor=None)
    return momentum.run_backtest(
        _read_quotes_since(spark, data_dir, start), strategy
    ).drop("timeframe")


def survivorship_bias(spark: SparkSession, data_dir: str, top_n: int = 50) -> DataFrame:
    """Run the monthly backtest on all products and on active products only, to measure survivorship bias."""
    active = catalogue.filter_products_by_status(
        read_table(spark, data_dir, "products"), [catalogue.ACTIVE]
    )
    quotes = read_weekday_quotes(spark, data_dir)
    universes = {"all": None, "active": active}
    return momentum.run_backtest(quotes, Strategy(["M"], [top_n]), universes).drop(
        *evaluation.RUN_KEYS
    )


def sweep_correlations(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = SWEEP_SIZES,
    volatility_csv: str | None = None,
) -> DataFrame:
    """Correlate each sweep run's returns with market volatility, read from its table or from a CSV file."""
    quotes = read_weekday_quotes(spark, data_dir)
    volatility = _read_volatility(spark, data_dir, volatility_csv)
    return evaluation.compute_volatility_correlations(
        quotes, volatility, Strategy(sizes=sizes)
    ).drop("lookback")


def align_with_volatility(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = SWEEP_SIZES,
    volatility_csv: str | None = None,
) -> DataFrame:
    """Join each sweep run's non-zero period returns with market volatility for the same period."""
    quotes = read_weekday_quotes(spark, data_dir)
    volatility = _read_volatility(spark, data_dir, volatility_csv)
    joined = evaluation.join_returns_with_volatility(
        quotes, volatility, Strategy(sizes=sizes)
    )
    return joined.select("timeframe", "top_n", "period_end", "period_return", "vol")


def strategy_vs_volatility(
    spark: SparkSession,
    data_dir: str,
    top_n: int = 55,
    volatility_csv: str | None = None,
) -> DataFrame:
    """Compute z-scores of one strategy's returns and of market volatility, along with their correlation."""
    quotes = read_weekday_quotes(spark, data_dir)
    volatility = _read_volatility(spark, data_dir, volatility_csv)
    return evaluation.standardise_returns_and_volatility(
        quotes, volatility, Strategy(sizes=[top_n])
    ).drop("lookback", "top_n")


def strategy_significance(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = SWEEP_SIZES
) -> DataFrame:
    """Compute a t-statistic per sweep run to test whether its mean return differs from zero."""
    return evaluation.compute_t_statistics(
        read_weekday_quotes(spark, data_dir), Strategy(sizes=sizes)
    ).drop("lookback")


def top_n_picks(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """Select the daily top-n products by past return, only on days when all n past returns are positive."""
    return _select_daily_picks(spark, data_dir, top_n).select(
        "pick_date", "symbol", "pick_rank", "past_return"
    )


def latest_picks(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """Return the latest day's picks, which are the products to buy next."""
    picks = momentum.select_latest_picks(read_weekday_quotes(spark, data_dir), top_n)
    return picks.withColumnRenamed("period_end", "pick_date").select(
        "symbol", "pick_date", "pick_rank", "past_return"
    )


def most_picked(
    spark: SparkSession, data_dir: str, top_n: int = 20, places: int = 20
) -> DataFrame:
    """Rank the products that the daily strategy picked most often."""
    return momentum.rank_most_picked(
        _select_daily_picks(spark, data_dir, top_n), places
    )


def position_returns(
    spark: SparkSession, data_dir: str, top_n: int = 20, cost: float = TRADING_COST
) -> DataFrame:
    """Compute each daily pick's contribution to the portfolio return, gross and net of trading cost."""
    picks = _select_daily_picks(spark, data_dir, top_n, cost)
    return picks.select(
        "pick_date", "symbol", "future_return", "gross_return", "net_return"
    )


def unverified_picks(
    spark: SparkSession, data_dir: str, top_n: int = 20, start: dt.date = RESEARCH_START
) -> DataFrame:
    """Count the monthly picks that are based on imported or unverified trading history."""
    picks = momentum.select_picks(
        _read_quotes_since(spark, data_dir, start), "M", top_n
    )
    return evaluation.count_unverified_picks(
        picks, read_table(spark, data_dir, "products")
    )


def momentum_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a monthly cross-sectional regression of future returns on past returns over all products."""
    return research.fit_momentum_regression(read_weekday_quotes(spark, data_dir))


def score_return_model(
    spark: SparkSession, data_dir: str, split: dt.date = dt.date(2021, 1, 1)
) -> DataFrame:
    """Train a next-month return model on product scores before `split` and predict returns for the later months."""
    scores = read_table(spark, data_dir, "product_scores")
    quotes = read_weekday_quotes(spark, data_dir)
    predictions = research.predict_returns(
        research.build_score_examples(scores, quotes), split
    )
    return predictions.select("symbol", "period_end", "actual", "predicted")


def trader_equity_returns(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = YEAR_BEFORE,
    as_of: dt.date = AS_OF,
) -> DataFrame:
    """Summarise returns by trader equity decile to show whether traders with more equity are more profitable."""
    quotes = filter_time_range(read_quotes(spark, data_dir), start, as_of, "quote_date")
    return research.summarise_returns_by_equity_decile(
        quotes, read_table(spark, data_dir, "products")
    )


def _read_quotes_since(spark: SparkSession, data_dir: str, start: dt.date) -> DataFrame:
    return filter_time_range(
        read_weekday_quotes(spark, data_dir), start, column="quote_date"
    )


def _select_daily_picks(
    spark: SparkSession, data_dir: str, top_n: int, cost: float = TRADING_COST
) -> DataFrame:
    picks = momentum.select_picks(
        read_weekday_quotes(spark, data_dir), "D", top_n, cost
    )
    return picks.withColumnRenamed("period_end", "pick_date")


def _read_volatility(
    spark: SparkSession, data_dir: str, csv_path: str | None
) -> DataFrame:
    return (
        read_volatility_csv(spark, csv_path)
        if csv_path
        else read_table(spark, data_dir, "market_volatility")
    )
