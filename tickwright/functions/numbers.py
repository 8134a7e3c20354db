"""Arithmetic and statistics helpers that return null for undefined results instead of NaN or an error."""

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    covar_pop,
    lit,
    nanvl,
    rint,
    stddev_pop,
    try_divide,
    when,
)


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark sorts NaN above every number, so it must be removed before ranking."""
    return nanvl(value, lit(None))


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide two columns, returning 0.0 when the divisor is zero."""
    return when(divisor == 0, 0.0).otherwise(dividend / divisor)


def round_to_scale(value: Column, scale: Column) -> Column:
    """Round to the nearest 1 / `scale` using half-to-even rounding in double precision.

    About half of all mid prices fall on a tie, where the decimal arithmetic of `round` and `bround` can differ.
    """
    return try_divide(rint(value * scale), scale)


def has_multiple_values(value: Column, window: WindowSpec | None = None) -> Column:
    """Return whether a group has multiple distinct values. Unlike a variance check, this has no rounding error."""
    return _apply_window(F.min(value), window) < _apply_window(F.max(value), window)


def correlation(x: Column, y: Column, window: WindowSpec | None = None) -> Column:
    """Compute the Pearson correlation; null if either column is constant. Every row must have both values."""
    stddev_product = _apply_window(stddev_pop(x), window) * _apply_window(
        stddev_pop(y), window
    )
    return when(
        has_multiple_values(x, window) & has_multiple_values(y, window),
        try_divide(_apply_window(covar_pop(x, y), window), stddev_product),
    )


def zscore(value: Column, window: WindowSpec) -> Column:
    """Compute the z-score over `window` using the population standard deviation; null if the value is constant."""
    deviation = value - avg(value).over(window)
    return when(
        has_multiple_values(value, window),
        try_divide(deviation, stddev_pop(value).over(window)),
    )


def _apply_window(aggregate: Column, window: WindowSpec | None) -> Column:
    return aggregate if window is None else aggregate.over(window)
