"""Backtest evaluation: correlation with market volatility, statistical significance and use of unverified history."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    col,
    count,
    count_if,
    sqrt,
    stddev_samp,
    trunc,
    try_divide,
    when,
)

from tickwright.functions.numbers import (
    correlation,
    finite,
    has_multiple_values,
    zscore,
)
from tickwright.functions.times import to_epoch_millis
from tickwright.operators.momentum import Strategy, run_backtest
from tickwright.operators.panel import filter_weekdays
from tickwright.operators.periods import period_end
from tickwright.operators.rows import (
    explode_variants,
    get_latest_records,
    create_local_dataframe,
)

RUN_KEYS = ["timeframe", "lookback", "top_n"]


def compute_period_volatility(
    volatility: DataFrame, timeframes: Sequence[str]
) -> DataFrame:
    """Return the last finite weekday volatility in each period as `vol`."""
    daily_vol = (
        filter_weekdays(volatility, "vol_date")
        .withColumn("vol", finite(col("vol_portfolio")))
        .dropna(subset="vol")
    )
    periods = {
        name: {"period_end": period_end(col("vol_date"), name)} for name in timeframes
    }
    return get_latest_records(
        explode_variants(daily_vol, "timeframe", periods),
        ["timeframe", "period_end"],
        ["vol_date"],
        ["vol"],
    )


def join_returns_with_volatility(
    quotes: DataFrame, volatility: DataFrame, strategy: Strategy
) -> DataFrame:
    """Join the strategy's non-zero period returns to period volatility, dropping periods with no volatility value."""
    period_vol = broadcast(compute_period_volatility(volatility, strategy.timeframes))
    return _get_nonzero_returns(quotes, strategy).join(
        period_vol, ["timeframe", "period_end"]
    )


def compute_volatility_correlations(
    quotes: DataFrame, volatility: DataFrame, strategy: Strategy
) -> DataFrame:
    """Compute each run's correlation between return and volatility, and the number of periods it is based on."""
    runs = join_returns_with_volatility(quotes, volatility, strategy).groupBy(*RUN_KEYS)
    pearson = correlation(col("period_return"), col("vol"))
    return _fill_missing_runs(
        runs.agg(count("*").alias("periods"), pearson.alias("correlation")), strategy
    )


def standardise_returns_and_volatility(
    quotes: DataFrame, volatility: DataFrame, strategy: Strategy
) -> DataFrame:
    """Compute per-run z-scores of returns and volatility, and add the run's correlation to every row."""
    run_window = Window.partitionBy(*RUN_KEYS)
    period_return = col("period_return")
    vol = col("vol")
    return join_returns_with_volatility(quotes, volatility, strategy).withColumns(
        {
            "return_z": zscore(period_return, run_window),
            "vol_z": zscore(vol, run_window),
            "correlation": correlation(period_return, vol, run_window),
        }
    )


def compute_t_statistics(quotes: DataFrame, strategy: Strategy) -> DataFrame:
    """Compute a one-sample t-statistic per run, testing its non-zero period returns against a mean of zero."""
    n_periods = count("*")
    mean = avg("period_return")
    stddev = stddev_samp("period_return")
    t_statistic = when(
        has_multiple_values(col("period_return")),
        try_divide(mean * sqrt(n_periods), stddev),
    )
    run_stats = (
        _get_nonzero_returns(quotes, strategy)
        .groupBy(*RUN_KEYS)
        .agg(
            n_periods.alias("periods"),
            mean.alias("mean_return"),
            stddev.alias("std_return"),
            t_statistic.alias("t_statistic"),
        )
    )
    return _fill_missing_runs(run_stats, strategy)


def count_unverified_picks(monthly_picks: DataFrame, products: DataFrame) -> DataFrame:
    """Count the picks per month whose signal month began before the product's history was imported or verified."""
    signal_start_ms = to_epoch_millis(add_months(trunc("period_end", "month"), -1))
    unverified_count = count_if(
        col("validation_ms").isNull() | (col("validation_ms") > signal_start_ms)
    )
    return (
        monthly_picks.join(
            products.select("symbol", "migration_ms", "validation_ms").distinct(),
            "symbol",
            "left",
        )
        .groupBy("period_end")
        .agg(
            count_if(col("migration_ms") > signal_start_ms).alias("imported_picks"),
            unverified_count.alias("unverified_picks"),
            (unverified_count / count("*")).alias("unverified_share"),
        )
    )


def _get_nonzero_returns(quotes: DataFrame, strategy: Strategy) -> DataFrame:
    return (
        run_backtest(quotes, strategy)
        .drop("cumulative_return")
        .filter(col("period_return") != 0)
    )


def _fill_missing_runs(results: DataFrame, strategy: Strategy) -> DataFrame:
    param_grid = product(strategy.timeframes, strategy.lookbacks, strategy.sizes)
    runs = create_local_dataframe(
        results.sparkSession, "timeframe string, lookback int, top_n int", param_grid
    )
    return runs.join(results, RUN_KEYS, "left").fillna({"periods": 0})
