"""Tests that partition count, not partition size, grows with the quotes table. All quotes are synthetic."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tests.builders import random_walk, weekday
from tests.compare import assert_rows, assert_same_table
from tests.odd_tables import write_tables
from tests.test_physical_plans import get_final_plan
from tickwright.operators.panel import (
    deduplicate_quotes,
    with_calendar_index,
    get_valid_quotes,
)
from tickwright.operators.rows import create_local_dataframe
from tickwright.operators.skew import partition_by_load
from tickwright.plans import backtests, quotes
from tickwright.sources.tables import SCHEMAS

ROWS_PER_TASK = "tickwright.operators.skew.ROWS_PER_TASK"
MEMBERS_PER_TASK = "tickwright.operators.portfolio.MEMBERS_PER_TASK"
QUOTE_SCHEMA = "symbol string, quote_date date, quote double"
DAYS = 120


def make_quote_histories(num_products: int) -> list[tuple]:
    return [
        (product * DAYS + day, f"P{product:04d}", weekday(day), quote)
        for product in range(num_products)
        for day, quote in enumerate(random_walk(DAYS, product))
    ]


def max_partition_rows(df: DataFrame) -> int:
    return max(
        Counter(
            df.select(spark_partition_id().alias("task")).toArrow()["task"].to_pylist()
        ).values()
    )


@pytest.fixture(scope="module")
def market_dir(spark, tmp_path_factory) -> str:
    volatility = [
        (weekday(day), value) for day, value in enumerate(random_walk(DAYS, 1_000))
    ]
    tables = {
        "daily_quotes": make_quote_histories(200),
        "market_volatility": volatility,
    }
    return write_tables(tmp_path_factory.mktemp("market"), tables)


@pytest.mark.parametrize("products", [400, 1_600])
def test_partition_size_stays_bounded_as_product_count_grows(
    spark, monkeypatch, products
):
    monkeypatch.setattr(ROWS_PER_TASK, 6_000)
    daily_quotes = create_local_dataframe(
        spark, SCHEMAS["daily_quotes"], make_quote_histories(products)
    )
    assert (
        max_partition_rows(with_calendar_index(get_valid_quotes(daily_quotes))) < 12_000
    )


def test_hot_symbol_is_deduplicated_before_shuffle_by_symbol(spark, monkeypatch):
    monkeypatch.setattr(ROWS_PER_TASK, 100)
    hot_rows = [(seq, "HOT", weekday(seq % 2), float(seq)) for seq in range(1_000)]
    rows_with_nulls = [
        (1_000, "HOT", weekday(1), None),
        (None, "HOT", weekday(0), 5.0),
        (None, "HOT", weekday(2), 5.0),
    ]
    other_rows = [
        (1, "CALM", weekday(0), 1.0),
        (2, "CALM", weekday(0), 2.0),
        (3, None, weekday(0), 3.0),
    ]
    deduplicated = deduplicate_quotes(
        create_local_dataframe(
            spark, SCHEMAS["daily_quotes"], hot_rows + rows_with_nulls + other_rows
        )
    )
    expected_hot_rows = [
        ("HOT", weekday(0), 998.0),
        ("HOT", weekday(1), None),
        ("HOT", weekday(2), None),
    ]
    assert_rows(deduplicated, [("CALM", weekday(0), 2.0), *expected_hot_rows])
    _, before_shuffle = re.split(
        r"hashpartitioning\(symbol#\d+, \d+\)", get_final_plan(deduplicated)
    )
    assert "partial_max_by" in before_shuffle


def test_pre_aggregates_only_hot_keys_and_preserves_null_keys(spark, monkeypatch):
    monkeypatch.setattr(ROWS_PER_TASK, 10)
    df = create_local_dataframe(
        spark, "key string", [("hot",)] * 11 + [("calm",)] * 10 + [(None,)] * 2
    )
    partitioned = partition_by_load(df, "key", lambda hot_df: hot_df.distinct())
    assert Counter(row.key for row in partitioned.collect()) == {
        "hot": 1,
        "calm": 10,
        None: 2,
    }


@pytest.mark.parametrize(
    "query",
    [
        backtests.align_with_volatility,
        backtests.momentum_backtest,
        backtests.strategy_significance,
        backtests.strategy_vs_volatility,
        backtests.sweep_correlations,
        backtests.top_n_sweep,
        quotes.last_n_rows,
    ],
)
def test_shuffle_partition_count_scales_without_changing_results(
    spark, monkeypatch, market_dir, query
):
    baseline = query(spark, market_dir).toArrow()
    monkeypatch.setattr(ROWS_PER_TASK, 1_200)
    result = query(spark, market_dir)
    assert set(
        re.findall(r"hashpartitioning\(symbol#\d+, ([^)]*)\)", get_final_plan(result))
    ) == {"20"}
    assert baseline.num_rows > 0
    assert_same_table(result.toArrow(), baseline)
