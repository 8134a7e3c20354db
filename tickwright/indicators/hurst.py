"""Hurst exponents of log quotes using rescaled range (R/S) analysis (Hurst 1951; Mandelbrot and Wallis 1969).

A series is split into complete chunks of several sizes. Each chunk's range R is divided by the standard deviation S
of its increments, and the exponent is the regression slope of log mean R/S on log chunk size. Values above 0.5
indicate a trending series; values below 0.5 indicate mean reversion.
"""

from collections.abc import Mapping
from itertools import count, takewhile
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    explode,
    floor,
    lit,
    log,
    regr_slope,
    row_number,
    stddev_samp,
    try_divide,
    when,
)

from tickwright.functions.numbers import finite
from tickwright.indicators.series import add_series_columns, lagged, recent
from tickwright.operators.panel import QUOTE_KEYS, symbol_date_window
from tickwright.operators.returns import growth_ratio

WINDOW = 101
THRESHOLDS = (0.3, 0.7)
VOLATILITY_DAYS = 21
MIN_HISTORY = 100

# How increments are derived: relative changes (price), differences (random_walk) or the values themselves (change).
SERIES_KINDS = ("price", "random_walk", "change")

_MAX_DATE_COUNT = 10**7


class HurstEstimator(NamedTuple):
    """R/S settings. The simplified estimator uses a chunk's raw range; the full one subtracts the drift first."""

    kind: str = "price"
    simplified: bool = True


def chunk_sizes(length: int) -> list[int]:
    """Return log-spaced chunk sizes (four per decade, starting at 10), followed by the full length."""
    return [
        *takewhile(
            lambda size: size < length - 1, (int(10 ** (k / 4)) for k in count(4))
        ),
        length,
    ]


def classify_regime(
    hurst: Column, thresholds: tuple[float, float] = THRESHOLDS
) -> Column:
    """Return 1 (trending) above the upper threshold, -1 (mean-reverting) below the lower, and 0 otherwise or if null."""
    lower, upper = thresholds
    return when(hurst > upper, 1).when(hurst < lower, -1).otherwise(0)


def rolling_volatility(quotes: DataFrame, days: int = VOLATILITY_DAYS) -> DataFrame:
    """Add `volatility`, the sample standard deviation of each symbol's last `days` simple returns; null if fewer."""
    stddev = stddev_samp(growth_ratio() - 1).over(
        symbol_date_window().rowsBetween(1 - days, 0)
    )
    return quotes.withColumn(
        "volatility", when(row_number().over(symbol_date_window()) > days, stddev)
    )


def rolling_hurst(
    quotes: DataFrame,
    estimators: Mapping[str, HurstEstimator],
    window_size: int = WINDOW,
) -> DataFrame:
    """Add a Hurst exponent column per estimator, using the quotes from `window_size` to 2 rows before each row.

    Uses NumPy because Spark recomputes a sliding window frame for every row, costing over 200 updates per quote.
    """
    if unknown_kinds := {estimator.kind for estimator in estimators.values()} - set(
        SERIES_KINDS
    ):
        raise ValueError(
            f"Series kinds are {', '.join(SERIES_KINDS)}, not {sorted(unknown_kinds)}."
        )
    if len(chunk_sizes(window_size - 1)) < 2:
        raise ValueError(
            f"A window of {window_size} rows is too short for two chunk sizes."
        )

    def compute(position: np.ndarray, values: np.ndarray) -> dict[str, np.ndarray]:
        return {
            name: np.where(
                position >= window_size,
                _compute_hurst_exponents(np.log(values), estimator, window_size),
                np.nan,
            )
            for name, estimator in estimators.items()
        }

    return add_series_columns(
        quotes, ["symbol"], "quote_date", ["quote"], compute, list(estimators)
    )


def regime_report(
    quotes: DataFrame,
    window_size: int = WINDOW,
    thresholds: tuple[float, float] = THRESHOLDS,
) -> DataFrame:
    """Return the quote, rolling Hurst exponent, regime and 21-day volatility for each symbol and date."""
    report = rolling_hurst(
        rolling_volatility(quotes), {"hurst": HurstEstimator()}, window_size
    )
    return report.withColumn(
        "regime", classify_regime(col("hurst"), thresholds)
    ).select(*QUOTE_KEYS, "quote", "hurst", "regime", "volatility")


def full_history_hurst(
    quotes: DataFrame, thresholds: tuple[float, float] = THRESHOLDS
) -> DataFrame:
    """Compute the exponent and regime per symbol with at least 100 quotes, using the simplified price estimator."""
    length, size, position, level = (
        col(name) for name in ("quotes", "size", "position", "level")
    )
    increments = quotes.withColumn("level", log("quote")).withColumns(
        {
            "step": try_divide(level, F.lag(level).over(symbol_date_window())) - 1,
            "position": row_number().over(symbol_date_window()) - 1,
            "quotes": F.count("*").over(
                symbol_date_window().rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    candidate_sizes = chunk_sizes(_MAX_DATE_COUNT)
    num_valid_sizes = sum(
        (length - 1 > candidate).cast("int") for candidate in candidate_sizes
    )
    chunk_range = try_divide(F.max(level), F.min(level)) - 1
    stddev = stddev_samp(when(position % size > 0, col("step")))
    return (
        increments.filter(length >= MIN_HISTORY)
        .withColumn(
            "size",
            explode(
                array_append(
                    F.slice(lit(candidate_sizes), 1, num_valid_sizes),
                    length.cast("int"),
                )
            ),
        )
        .filter(position < length - length % size)
        .groupBy("symbol", "quotes", "size", floor(position / size))
        .agg(
            when(
                (finite(chunk_range) > 0) & (finite(stddev) > 0),
                try_divide(chunk_range, stddev),
            ).alias("rescaled")
        )
        .groupBy("symbol", "quotes", "size")
        .agg(log(avg("rescaled")).alias("log_mean"))
        .groupBy("symbol", "quotes")
        .agg(
            when(F.count("log_mean") >= 2, regr_slope("log_mean", log(size))).alias(
                "hurst"
            )
        )
        .withColumn("regime", classify_regime(col("hurst"), thresholds))
    )


def _compute_hurst_exponents(
    levels: np.ndarray, estimator: HurstEstimator, window_size: int
) -> np.ndarray:
    """Compute rolling Hurst exponents. Chunks end at fixed lags, so those of one size share a rolling R/S series."""
    sizes = chunk_sizes(window_size - 1)
    log_means = []
    for size in sizes:
        rescaled = _rescaled_ranges(levels, size, estimator)
        chunks = [
            lagged(rescaled, lag) for lag in range(window_size + 1 - size, 1, -size)
        ]
        log_means.append(np.log(_nanmean(chunks)))
    log_sizes = np.where(np.isnan(log_means), np.nan, np.log(sizes)[:, None])
    centred = log_sizes - _nanmean(log_sizes)
    return np.nansum(centred * log_means, axis=0) / np.nansum(centred**2, axis=0)


def _rescaled_ranges(
    levels: np.ndarray, size: int, estimator: HurstEstimator
) -> np.ndarray:
    """Compute R/S over the trailing `size` levels at each row; NaN unless R and S are both finite and positive."""
    kind, simplified = estimator
    increments = {
        "price": levels / lagged(levels) - 1,
        "random_walk": levels - lagged(levels),
        "change": levels,
    }[kind]
    chunk_increments = recent(increments, size if kind == "change" else size - 1)
    if simplified and kind != "change":
        highest = recent(levels, size).max(axis=0)
        lowest = recent(levels, size).min(axis=0)
        chunk_range = highest / lowest - 1 if kind == "price" else highest - lowest
    else:
        chunk_range = _path_ranges(
            chunk_increments, drift=0.0 if simplified else chunk_increments.mean(axis=0)
        )
    ratio = chunk_range / _sample_stddevs(chunk_increments)
    return np.where(np.isfinite(ratio) & (ratio > 0), ratio, np.nan)


def _path_ranges(chunk_increments: np.ndarray, drift: float | np.ndarray) -> np.ndarray:
    """Return the per-column range of the cumulative sum of drift-adjusted increments, starting from 0."""
    cumsum, highest, lowest = np.zeros((3, chunk_increments.shape[1]))
    for increment in chunk_increments:
        cumsum += increment - drift
        highest = np.maximum(highest, cumsum)
        lowest = np.minimum(lowest, cumsum)
    return highest - lowest


def _sample_stddevs(chunk_increments: np.ndarray) -> np.ndarray:
    """Return the sample standard deviation of each column.

    Values are shifted by the last increment so that a constant column yields exactly 0.
    """
    sums, sum_squares = np.zeros((2, chunk_increments.shape[1]))
    for increment in chunk_increments[:-1]:
        delta = increment - chunk_increments[-1]
        sums += delta
        sum_squares += delta * delta
    return np.sqrt(
        (sum_squares - sums**2 / len(chunk_increments)) / (len(chunk_increments) - 1)
    )


def _nanmean(rows: list[np.ndarray] | np.ndarray) -> np.ndarray:
    return np.nansum(rows, axis=0) / np.isfinite(rows).sum(axis=0)
