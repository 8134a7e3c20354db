"""Pairwise correlations of products' daily log returns."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    lag,
    least,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tickwright.operators.panel import symbol_date_window, with_calendar_index
from tickwright.operators.returns import log_return
from tickwright.operators.rows import Symbols, get_distinct_symbols, select_symbols
from tickwright.operators.skew import salted_join
from tickwright.workspace import materialize

MIN_COMMON_DAYS = 21

_PAIR_KEYS = ["symbol_a", "symbol_b"]
_TILE_KEYS = ["low_block", "high_block"]
_PAIR_BATCH_SIZE = 1_000


def build_return_series(quotes: DataFrame, symbols: Symbols | None = None) -> DataFrame:
    """Build one row per symbol with a `returns` array for calendar days `first_no` to `last_no`, null where missing."""
    days_elapsed = col("day_no") - lag("day_no").over(symbol_date_window())
    selected_quotes = select_symbols(with_calendar_index(quotes), symbols)
    daily_returns = selected_quotes.withColumns(
        {"days_passed": days_elapsed, "log_return": log_return()}
    )
    segment = struct(
        "day_no", array_repeat("log_return", col("days_passed")).alias("returns")
    )
    return (
        daily_returns.filter(col("days_passed").isNotNull())
        .groupBy("symbol")
        .agg(
            F.min(col("day_no") - col("days_passed") + 1).alias("first_no"),
            F.max("day_no").alias("last_no"),
            flatten(sort_array(collect_list(segment))["returns"]).alias("returns"),
            count_if(col("log_return") != 0).alias("moves"),
            F.sum("log_return").alias("return_sum"),
        )
    )


def compute_basket_correlations(
    members: DataFrame,
    quotes: DataFrame,
    key: str,
    min_days: int = MIN_COMMON_DAYS,
    block_size: int = 500,
) -> DataFrame:
    """Compute the correlation of each product pair in a basket that has returns on at least `min_days` common dates.

    Only pairs that share a basket are generated, and each is computed once even if it occurs in several baskets.
    Products are hashed into blocks of about `block_size`; a series is replicated once per block it is paired with.
    """
    series = materialize(
        build_return_series(quotes, get_distinct_symbols(members)).filter(
            size("returns") >= min_days
        )
    )
    blocks = _assign_blocks(
        members, key, block_size, max(1, math.ceil(series.count() / block_size))
    )
    member_blocks = materialize(
        members.join(
            series.select("symbol", "first_no", "last_no").join(blocks, "symbol"),
            "symbol",
        )
    )

    def with_suffix(suffix: str) -> DataFrame:
        return member_blocks.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in member_blocks.columns if name != key}
        )

    overlap_days = (
        least("last_no_a", "last_no_b") - greatest("first_no_a", "first_no_b") + 1
    )
    tile_cols = [
        func("block_a", "block_b").alias(name)
        for func, name in zip((least, greatest), _TILE_KEYS)
    ]
    is_candidate = (col("symbol_a") < col("symbol_b")) & (overlap_days >= min_days)
    pairs = materialize(
        salted_join(with_suffix("a"), {key: with_suffix("b")})
        .filter(is_candidate)
        .select(key, *_PAIR_KEYS, *tile_cols)
    )

    pairs_by_tile = pairs.drop(key).distinct().groupBy(*_TILE_KEYS)
    tile_series = (
        pairs.select(*_TILE_KEYS, explode(array(*_PAIR_KEYS)).alias("symbol"))
        .distinct()
        .join(series, "symbol")
    )
    schema = "symbol_a string, symbol_b string, common_days bigint, correlation double"
    correlations = pairs_by_tile.cogroup(
        tile_series.toDF(*tile_series.columns).groupBy(*_TILE_KEYS)
    ).applyInArrow(_correlate_tile, schema)
    basket_correlations = pairs.join(
        correlations.filter(col("common_days") >= min_days), _PAIR_KEYS
    )
    return basket_correlations.select(key, *_PAIR_KEYS, "common_days", "correlation")


def _assign_blocks(
    members: DataFrame, key: str, block_size: int, n_blocks: int
) -> DataFrame:
    """Assign each symbol a `block` based on its largest basket, so most of that basket's pairs are co-located."""
    basket_sizes = members.groupBy(key).agg(count("*").alias("size"))
    largest_basket = F.max(struct("size", key))
    salt = pmod(xxhash64("symbol"), ceil(largest_basket["size"] / block_size))
    block = pmod(xxhash64(largest_basket, salt), lit(n_blocks)).alias("block")
    return members.join(basket_sizes, key).groupBy("symbol").agg(block)


def _correlate_tile(pairs: pa.Table, series: pa.Table) -> pa.Table:
    returns = pc.list_flatten(series["returns"]).to_numpy()
    first_days = series["first_no"].to_numpy()
    last_days = series["last_no"].to_numpy()
    # Index that day 0 of each series would have in the flattened `returns` array.
    offsets = np.cumsum(last_days - first_days + 1) - 1 - last_days
    series_indices = np.stack(
        [pc.index_in(pairs[name], series["symbol"]).to_numpy() for name in _PAIR_KEYS]
    )
    results = []
    for batch in np.split(
        series_indices, range(_PAIR_BATCH_SIZE, len(pairs), _PAIR_BATCH_SIZE), axis=1
    ):
        overlap_ends = last_days[batch].min(axis=0) + 1
        overlap_lengths = overlap_ends - first_days[batch].max(axis=0)
        pair_indices = np.repeat(np.arange(len(overlap_lengths)), overlap_lengths)
        day_indices = (
            np.arange(len(pair_indices))
            + (overlap_ends - np.cumsum(overlap_lengths))[pair_indices]
        )
        a, b = returns[offsets[batch][:, pair_indices] + day_indices]
        is_valid = ~np.isnan(a) & ~np.isnan(b)
        results.append(
            _compute_pearson(
                pair_indices[is_valid], a[is_valid], b[is_valid], len(overlap_lengths)
            )
        )
    common_days, correlations = map(np.concatenate, zip(*results))
    columns = [
        *pairs.select(_PAIR_KEYS).columns,
        common_days,
        pa.array(correlations, mask=np.isnan(correlations)),
    ]
    return pa.table(columns, names=[*_PAIR_KEYS, "common_days", "correlation"])


def _compute_pearson(
    pair_indices: np.ndarray, a: np.ndarray, b: np.ndarray, n_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's day count and Pearson correlation, which is NaN if either series is constant."""

    def sum_by_pair(values: np.ndarray | None) -> np.ndarray:
        return np.bincount(pair_indices, values, n_pairs)

    def demean(values: np.ndarray) -> np.ndarray:
        # Subtract the first value so a constant series becomes exactly 0, regardless of rounding error in its mean.
        shifted = values - values[(np.cumsum(day_counts) - day_counts)[pair_indices]]
        return shifted - (sum_by_pair(shifted) / day_counts)[pair_indices]

    day_counts = sum_by_pair(None)
    with np.errstate(all="ignore"):
        a, b = demean(a), demean(b)
        return day_counts, sum_by_pair(a * b) / np.sqrt(
            sum_by_pair(a * a) * sum_by_pair(b * b)
        )
