"""Tests for Hurst exponents against a reference implementation that computes each window directly."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.builders import make_quotes, random_walk, weekday
from tests.compare import assert_rows
from tickwright.indicators import hurst
from tickwright.indicators.hurst import HurstEstimator
from tickwright.operators.rows import create_local_dataframe

SERIES = {
    "ACROSS ONE": [round(quote / 100, 2) for quote in random_walk(110, 3)],
    "FLAT": [100.0] * 105,
    "PAUSED": random_walk(40, 1) + [97.0] * 70 + random_walk(20, 2),
    "SHORT": random_walk(99, 4),
    "WALK": random_walk(190, 5),
}


def reference_rescaled_range(chunk, kind, simplified):
    increments = {
        "price": chunk[1:] / chunk[:-1] - 1,
        "random_walk": np.diff(chunk),
        "change": chunk,
    }[kind]
    if not simplified:
        value_range = np.ptp(np.cumsum(increments - increments.mean()))
    elif kind == "price":
        value_range = chunk.max() / chunk.min() - 1
    else:
        value_range = np.ptp([0, *np.cumsum(increments)])
    return value_range / increments.std(ddof=1) if np.ptp(increments) > 0 else np.nan


def reference_hurst_exponent(quotes, estimator):
    log_quotes, points = np.log(quotes), []
    for size in hurst.chunk_sizes(len(log_quotes)):
        with np.errstate(all="ignore"):
            chunks = log_quotes[: len(log_quotes) // size * size].reshape(-1, size)
            ratios = [reference_rescaled_range(chunk, *estimator) for chunk in chunks]
        if valid_ratios := [ratio for ratio in ratios if 0 < ratio < np.inf]:
            points.append((np.log(size), np.log(np.mean(valid_ratios))))
    return float(np.polyfit(*zip(*points), 1)[0]) if len(points) >= 2 else None


def test_chunk_sizes_are_log_spaced():
    assert hurst.chunk_sizes(100) == [10, 17, 31, 56, 100]
    assert hurst.chunk_sizes(101) == [10, 17, 31, 56, 101]
    assert hurst.chunk_sizes(1_002)[-4:] == [316, 562, 1_000, 1_002]


@pytest.mark.parametrize("window", [101, 40])
def test_rolling_hurst_matches_reference_for_all_variants(spark, window):
    variants = [
        HurstEstimator(*options)
        for options in product(hurst.SERIES_KINDS, [True, False])
    ]
    estimators = {f"hurst_{index}": variant for index, variant in enumerate(variants)}

    def compute_exponents(quotes, day):
        return [
            (
                reference_hurst_exponent(quotes[day - window : day - 1], variant)
                if day >= window
                else None
            )
            for variant in variants
        ]

    expected = [
        (symbol, weekday(day), *compute_exponents(quotes, day))
        for symbol, quotes in SERIES.items()
        for day in range(len(quotes))
    ]
    assert_rows(
        hurst.rolling_hurst(make_quotes(spark, SERIES), estimators, window).drop(
            "quote"
        ),
        expected,
    )


def test_full_history_hurst_matches_reference(spark):
    long_series = {
        symbol: quotes for symbol, quotes in SERIES.items() if len(quotes) >= 100
    }
    expected = [
        (symbol, len(quotes), reference_hurst_exponent(quotes, HurstEstimator()))
        for symbol, quotes in long_series.items()
    ]
    assert_rows(
        hurst.full_history_hurst(make_quotes(spark, SERIES)).drop("regime"), expected
    )


def test_regime_thresholds_are_exclusive(spark):
    exponents = create_local_dataframe(
        spark, "hurst double", [(value,) for value in (None, 0.29, 0.3, 0.7, 0.71)]
    )
    regimes = exponents.select(
        hurst.classify_regime(col("hurst")),
        hurst.classify_regime(col("hurst"), (0.4, 0.6)),
    ).collect()
    assert [tuple(row) for row in regimes] == [
        (0, 0),
        (-1, -1),
        (0, -1),
        (0, 1),
        (1, 1),
    ]


@pytest.mark.parametrize(
    ("estimator", "window"), [(HurstEstimator("volume"), 101), (HurstEstimator(), 12)]
)
def test_rejects_unknown_kind_or_too_small_window(spark, estimator, window):
    with pytest.raises(ValueError):
        hurst.rolling_hurst(make_quotes(spark, {}), {"hurst": estimator}, window)
