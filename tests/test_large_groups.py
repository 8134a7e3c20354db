"""Test that operators that split skewed groups across tasks match a single pass over each group."""

import datetime as dt
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, count, desc, greatest, lit, spark_partition_id

from tests.builders import parse_timestamp, make_quotes, random_walk
from tests.compare import assert_matches_sql, assert_rows
from tickwright.operators import audit, bars, slices
from tickwright.operators.correlation import compute_basket_correlations
from tickwright.operators.quantiles import (
    compute_exact_medians,
    interpolate_quantile,
    rank_values,
)
from tickwright.operators.rows import create_local_dataframe, top_n
from tickwright.operators.skew import salted_join, aggregate_for_skew_join
from tickwright.plans import (
    backtests,
    backtests_sql,
    feeds,
    feeds_sql,
    live,
    live_sql,
    screens,
    screens_sql,
)
from tickwright.sinks.bars import BAR_SCHEMA

pytestmark = pytest.mark.usefixtures("many_partitions")

RNG = random.Random(1)
VALUES = {
    "hot": [
        RNG.choice([None, None, None, float(RNG.randrange(40))]) for _ in range(1_500)
    ],
    "late": [None] * 400 + [1.0] + [None] * 400,
    "never": [None] * 3,
}


@pytest.fixture
def rows(spark):
    records = [
        (key, step, value)
        for key, values in VALUES.items()
        for step, value in enumerate(values)
    ]
    return create_local_dataframe(
        spark, "key string, step int, value double", RNG.sample(records, len(records))
    )


@pytest.fixture
def sliced(rows):
    return slices.slice_by_range(rows, ["key"], ["step"])


def reference_forward_fill(values):
    return list(
        accumulate(values, lambda last, value: last if value is None else value)
    )


def test_hot_key_is_split_into_multiple_slices(sliced):
    assert (
        sliced.where(col("key") == "hot").select(slices.SLICE_COL).distinct().count()
        >= 4
    )


@pytest.mark.parametrize("max_broadcast", [100, 0])
def test_slice_by_load_splits_only_high_volume_hours(spark, monkeypatch, max_broadcast):
    monkeypatch.setattr("tickwright.operators.skew.MAX_HOT_KEYS", max_broadcast)
    offsets = [("busy", i / 2) for i in range(7_200)] + [("quiet", 0), ("quiet", 3_599)]
    tick_rows = [
        (symbol, parse_timestamp("10:00") + dt.timedelta(seconds=offset))
        for symbol, offset in offsets
    ]
    ticks = create_local_dataframe(spark, "symbol string, ts timestamp_ntz", tick_rows)
    slice_sizes = (
        slices.slice_by_load(ticks, ticks, ["symbol"], "1h", 2_000)
        .groupBy("symbol", slices.SLICE_COL)
        .count()
    )
    quarter_hour_slices = [
        ("busy", parse_timestamp(f"10:{minute:02d}"), 1_800)
        for minute in (0, 15, 30, 45)
    ]
    assert_rows(
        slice_sizes, [*quarter_hour_slices, ("quiet", parse_timestamp("10:00"), 2)]
    )


def test_gap_statistics_match_numpy_and_window_by_slice(spark):
    gaps = np.random.default_rng(2).exponential(900, 5_000).round(1)
    gaps_df = create_local_dataframe(
        spark, "symbol string, gap_ms double", [("A", gap) for gap in gaps.tolist()]
    )
    statistics = audit.gap_statistics(audit.count_gaps(gaps_df)).select(
        "std_ms", *audit.QUARTILES
    )
    assert_rows(
        statistics,
        [(float(gaps.std(ddof=1)), *np.quantile(gaps, [0.25, 0.5, 0.75]).tolist())],
    )
    assert (
        "windowspecdefinition(slice#"
        in statistics._jdf.queryExecution().executedPlan().toString()
    )


def test_fill_empty_bars_distributes_one_symbol_across_partitions(spark):
    seconds = [0, 1, 9_999, 10_000, 35_000, 200_000]
    sparse_bars = [
        (
            "A",
            parse_timestamp("00:00") + dt.timedelta(seconds=second),
            *[float(second)] * 5,
            1,
        )
        for second in seconds
    ]
    filled_bars = bars.fill_empty_bars(
        create_local_dataframe(spark, BAR_SCHEMA, sparse_bars), "1s", ["fill"]
    )
    actual = (
        filled_bars.select("ts", "close", spark_partition_id().alias("task"))
        .toArrow()
        .sort_by("ts")
    )
    assert (
        actual["close"].to_pylist()
        == np.repeat(seconds, np.diff(seconds, append=200_001)).tolist()
    )
    assert set(np.diff(actual["ts"].to_numpy()).tolist()) == {dt.timedelta(seconds=1)}
    assert max(Counter(actual["task"].to_pylist()).values()) < len(actual) / 2


def test_blockwise_correlations_match_pandas_for_large_basket(spark):
    series = {
        f"S{seed:03d}": [None] * (seed % 30) + random_walk(45 - seed % 9, seed)
        for seed in range(300)
    }
    series["S007"][20] = None
    series["FLAT"] = [2.0**-day for day in range(75)]
    members = create_local_dataframe(
        spark, "basket int, symbol string", [(1, symbol) for symbol in series]
    )
    actual = (
        compute_basket_correlations(
            members, make_quotes(spark, series), "basket", block_size=40
        )
        .toArrow()
        .to_pandas()
    )

    quotes = pd.DataFrame(
        {symbol: pd.Series(values, dtype=float) for symbol, values in series.items()}
    )
    returns = np.log(quotes / quotes.shift())
    common_days = returns.notna().T.astype(int) @ returns.notna().astype(int)
    idx_a, idx_b = (
        returns.columns.get_indexer(actual[name]) for name in ("symbol_a", "symbol_b")
    )
    assert (
        len(actual)
        == len(set(zip(idx_a, idx_b)))
        == np.count_nonzero(np.triu(common_days, 1) >= 21)
    )
    assert (actual.common_days == common_days.to_numpy()[idx_a, idx_b]).all()
    np.testing.assert_allclose(
        actual.correlation, returns.corr().to_numpy()[idx_a, idx_b], atol=1e-9
    )


def test_get_page_supports_deep_pagination(spark):
    page = slices.get_page(spark.range(40_000), [desc("id")], 10_000, 3)
    assert [row.id for row in page.collect()] == [9999, 9998, 9997]


def test_forward_fill_propagates_values_across_slices(sliced):
    expected = [
        (key, *row)
        for key, values in VALUES.items()
        for row in enumerate(reference_forward_fill(values))
    ]
    assert_rows(slices.forward_fill(sliced, ["key"], ["step"], ["value"]), expected)


def test_row_numbers_are_consecutive_across_slices(sliced):
    numbered = slices.with_row_number(sliced, ["key"], ["step"], "number", "rows").drop(
        "value"
    )
    assert_rows(
        numbered,
        [
            (key, n, n + 1, len(values))
            for key, values in VALUES.items()
            for n in range(len(values))
        ],
    )


def test_quantiles_match_numpy(rows):
    probabilities = [0, 0.1, 0.5, 0.999, 1]
    actual = (
        rank_values(rows, ["key"], "value")
        .groupBy("key")
        .agg(*[interpolate_quantile("value", p) for p in probabilities])
    )
    hot_quantiles = np.quantile(
        [value for value in VALUES["hot"] if value is not None], probabilities
    ).tolist()
    assert_rows(
        actual.toDF("key", *"abcde"),
        [("hot", *hot_quantiles), ("late", *[1.0] * 5), ("never", *[None] * 5)],
    )


def test_exact_medians_ignore_nulls_per_column(spark):
    orders = create_local_dataframe(
        spark,
        "key int, a double, b double",
        [(1, 10, 1), (1, 20, None), (1, 60, 3), (2, None, 4)],
    )
    assert_rows(
        compute_exact_medians(orders, ["key"], ["a", "b"]),
        [(1, 3, 20.0, 2.0), (2, 1, None, 4.0)],
    )


@pytest.mark.parametrize("n", [2, 1_200])
def test_top_n_is_exact_below_and_above_window_group_limit_threshold(rows, n):
    top_rows = top_n(rows, ["key"], [desc("step")], n, "rank").select(
        "key", "rank", "step"
    )
    sizes = {key: len(values) for key, values in VALUES.items()}
    assert_rows(
        top_rows,
        [
            (key, rank, size - rank)
            for key, size in sizes.items()
            for rank in range(1, min(n, size) + 1)
        ],
    )


def test_salted_join_matches_unsalted_join_and_distributes_hot_key(spark, rows):
    lookup = create_local_dataframe(
        spark,
        "key string, label int",
        [("hot", 1), ("hot", 2), ("never", 3), ("other", 4)],
    )
    joined = salted_join(rows, {"key": lookup}, rows_per_salt=20)
    assert Counter(joined.collect()) == Counter(rows.join(lookup, "key").collect())
    partition_counts = (
        joined.where(col("key") == "hot")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_counts) < 3_000 / 3


def test_aqe_splits_skewed_partition_in_join_with_aggregate(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    for name in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{name}", "1k")
    rows = session.range(0, 9_000, 1, 4).withColumn("key", greatest("id", lit(8_000)))
    joined = rows.join(
        aggregate_for_skew_join(rows, ["key"], count("*").alias("size")), "key"
    )
    assert Counter(row["size"] for row in joined.collect()) == {8_001: 8_001, 1: 999}
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_salted_join_handles_hot_keys_beyond_broadcast_limit(spark, rows, monkeypatch):
    monkeypatch.setattr("tickwright.operators.skew.MAX_HOT_KEYS", 1)
    lookup = create_local_dataframe(spark, "key string", [("hot",), ("late",)])
    assert Counter(salted_join(rows, {"key": lookup}).collect()) == Counter(
        rows.join(lookup, "key").collect()
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(screens.ranked_page, screens_sql.RANKED_PAGE, id="pages"),
        pytest.param(live.stream_quote_panel, live_sql.STREAM_QUOTE_PANEL, id="panel"),
        pytest.param(
            feeds.execution_quality_report,
            feeds_sql.EXECUTION_QUALITY_REPORT,
            id="medians",
        ),
        pytest.param(
            backtests.trader_equity_returns,
            backtests_sql.TRADER_EQUITY_RETURNS,
            id="tenths",
        ),
    ],
)
def test_range_partitioned_queries_match_sql_with_many_slices(
    spark, odd_dir, query, sql
):
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)
