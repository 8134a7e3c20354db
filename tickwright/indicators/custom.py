"""Apply user-defined indicators to each product's quotes."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickwright.indicators.series import (
    add_series_columns,
    one_series_at_a_time,
    recent,
)
from tickwright.operators.rows import explode_variants


@dataclass(frozen=True)
class CustomIndicator:
    """A user-defined indicator whose result is stored in the column `name`.

    `algorithm(values, *parameters)` reduces an array of quotes to a scalar. If `vectorised` is set, it must operate
    along the last axis and receives all of a product's windows in one call.
    """

    name: str
    algorithm: Callable[..., float | np.ndarray]
    parameters: tuple = ()
    vectorised: bool = False

    def over_windows(self, values: np.ndarray, window_size: int) -> np.ndarray:
        """Apply the algorithm to each trailing window of `window_size` values; NaN until the window is full."""
        result = np.full(len(values), np.nan)
        windows = recent(values, window_size).T[window_size - 1 :]
        if self.vectorised and len(windows):
            result[window_size - 1 :] = self.algorithm(windows, *self.parameters)
        else:
            result[window_size - 1 :] = [
                self.algorithm(window, *self.parameters) for window in windows
            ]
        return result


def apply_indicator(
    quotes: DataFrame, indicator: CustomIndicator, window_size: int
) -> DataFrame:
    """Compute the indicator per product in two modes, identified by `run_mode`.

    `rolling` uses the trailing `window_size` rows at each quote and is null until the window is full. `once` uses
    the product's full history and is reported on its last quote date.
    """
    if window_size < 1:
        raise ValueError("A window holds at least one quote.")

    @one_series_at_a_time
    def compute(values: np.ndarray) -> dict[str, np.ndarray]:
        return {
            "rolling": indicator.over_windows(values, window_size),
            "once": indicator.over_windows(values, len(values)),
            "rows_left": np.arange(len(values), dtype=float)[::-1],
        }

    results = add_series_columns(
        quotes,
        ["symbol"],
        "quote_date",
        ["quote"],
        compute,
        ["rolling", "once", "rows_left"],
    )
    return (
        explode_variants(
            results,
            "run_mode",
            {mode: {"value": col(mode)} for mode in ("rolling", "once")},
        )
        .filter((col("run_mode") == "rolling") | (col("rows_left") == 0))
        .select("symbol", "run_mode", "quote_date", col("value").alias(indicator.name))
    )


def longest_slump(values: np.ndarray, share: float) -> np.ndarray:
    """Return the length of the longest run below `share` times the running maximum (example vectorised algorithm)."""
    is_below = values < share * np.maximum.accumulate(values, axis=-1)
    position = np.arange(1, values.shape[-1] + 1)
    last_reset_position = np.maximum.accumulate(
        np.where(is_below, 0, position), axis=-1
    )
    return (position - last_reset_position).max(axis=-1)
