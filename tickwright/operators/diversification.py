"""Build a diversified basket of minimally correlated products."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pandas_udf

from tickwright.operators.correlation import MIN_COMMON_DAYS, build_return_series
from tickwright.operators.rows import create_local_dataframe
from tickwright.workspace import materialize

# Round scores before comparing candidates so that floating-point noise never affects the selection.
_COMPARISON_DECIMALS = 9


def select_uncorrelated_basket(
    quotes: DataFrame, size: int, min_moves: int = 100, shortlist_size: int = 100
) -> DataFrame:
    """Greedily select `size` products: the best performer, then repeatedly the one least correlated with the basket.

    Each pass scores all candidates in parallel and collects the best `shortlist_size` to the driver. Scores can only
    increase as the basket grows, so selection continues within the shortlist while its best candidate still beats
    the original score of its last entry. The result is identical to running a full pass per step.
    """
    candidates = materialize(
        build_return_series(quotes).where(col("moves") >= min_moves)
    )
    selected = candidates.orderBy(
        F.round("return_sum", _COMPARISON_DECIMALS).desc(), "symbol"
    ).take(min(size, 1))
    scores = [None]

    while 0 < len(selected) < size and (
        shortlist := _collect_least_correlated(candidates, selected, shortlist_size)
    ):
        for row, score in islice(
            _select_from_shortlist(shortlist, selected, shortlist_size),
            size - len(selected),
        ):
            selected.append(row)
            scores.append(score)

    steps = [
        (step_no, row.symbol, score)
        for step_no, (row, score) in enumerate(zip(selected, scores), 1)
    ]
    return create_local_dataframe(
        quotes.sparkSession, "step_no int, symbol string, max_correlation double", steps
    )


def compute_max_correlations(
    series: list[tuple], reference_series: list[tuple]
) -> np.ndarray:
    """Return the maximum absolute correlation of each (first_no, returns) series with any of `reference_series`.

    A correlation that is undefined or based on too few common dates is treated as 1.
    """
    x, y = np.split(_build_aligned_matrix([*series, *reference_series]), [len(series)])
    mask_x = np.isfinite(x).astype(float)
    mask_y = np.isfinite(y).astype(float)
    x = np.where(mask_x, x, 0.0)
    y = np.where(mask_y, y, 0.0)
    common_days = mask_x @ mask_y.T
    sum_x = x @ mask_y.T
    sum_y = mask_x @ y.T
    sum_sq_x = (x * x) @ mask_y.T
    sum_sq_y = mask_x @ (y * y).T
    with np.errstate(all="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / common_days
        sq_dev_y = sum_sq_y - sum_y**2 / common_days
        pearson = (x @ y.T - sum_x * sum_y / common_days) / np.sqrt(sq_dev_x * sq_dev_y)
    # Use a tolerance because rounding error can give a constant series a non-zero sum of squared deviations.
    is_defined = (
        (common_days >= MIN_COMMON_DAYS)
        & (sq_dev_x > 1e-12 * sum_sq_x)
        & (sq_dev_y > 1e-12 * sum_sq_y)
    )
    return np.where(is_defined, np.minimum(np.abs(pearson), 1.0), 1.0).max(axis=1)


def _collect_least_correlated(
    candidates: DataFrame, selected: list[Row], limit: int
) -> list[Row]:
    basket = _extract_series(selected)

    @pandas_udf("double")
    def score_candidates(first_no: pd.Series, returns: pd.Series) -> pd.Series:
        return pd.Series(
            compute_max_correlations(list(zip(first_no, returns)), basket).round(
                _COMPARISON_DECIMALS
            )
        )

    remaining = candidates.where(~col("symbol").isin([row.symbol for row in selected]))
    return (
        remaining.withColumn("compared", score_candidates("first_no", "returns"))
        .orderBy("compared", "symbol")
        .take(limit)
    )


def _select_from_shortlist(
    shortlist: list[Row], selected: list[Row], shortlist_size: int
) -> Iterator[tuple[Row, float]]:
    """Yield the next selections and their scores until a candidate outside the shortlist could be better."""
    cutoff = (
        (shortlist[-1].compared, shortlist[-1].symbol)
        if len(shortlist) == shortlist_size
        else (np.inf, "")
    )
    remaining = list(shortlist)
    basket = list(selected)
    while remaining:
        scores = compute_max_correlations(
            _extract_series(remaining), _extract_series(basket)
        )
        sort_keys = [
            (score, row.symbol)
            for score, row in zip(scores.round(_COMPARISON_DECIMALS), remaining)
        ]
        best_index = sort_keys.index(min(sort_keys))
        if sort_keys[best_index] > cutoff and len(remaining) < len(shortlist):
            return
        basket.append(remaining.pop(best_index))
        yield basket[-1], float(scores[best_index])


def _extract_series(rows: list[Row]) -> list[tuple]:
    return [(row.first_no, row.returns) for row in rows]


def _build_aligned_matrix(series: list[tuple]) -> np.ndarray:
    matrix = np.full(
        (len(series), max(first_no + len(returns) for first_no, returns in series)),
        np.nan,
    )
    for row, (first_no, returns) in zip(matrix, series):
        row[first_no : first_no + len(returns)] = np.asarray(returns, dtype=float)
    return matrix
