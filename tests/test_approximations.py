"""Tests that approximate results stay within their stated error bounds."""

from math import ceil, floor

import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_rows, connect
from tickwright.operators.catalogue import monthly_product_counts
from tickwright.plans import feeds, feeds_sql, quotes, ticks, ticks_sql


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_within_one_percent_of_rank(estimate, sorted_values, quantile):
    min_rank = floor((quantile - 0.01) * len(sorted_values))
    max_rank = ceil((quantile + 0.01) * len(sorted_values)) + 1
    assert (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, len(sorted_values)) - 1]
    )


def fetch_sorted_values(data_dir, subquery, key_col, value_col):
    sql = f"SELECT {key_col}, list({value_col} ORDER BY {value_col}) FROM ({subquery}) WHERE {value_col} IS NOT NULL GROUP BY 1"
    return dict(connect(data_dir).sql(sql).fetchall())


def test_gap_quartiles(spark, data_dir):
    exact = fetch_sorted_values(data_dir, ticks_sql.TICK_GAPS, "symbol", "gap_ms")
    rows = ticks.approx_tick_gap_quartiles(spark, data_dir).collect()
    assert {row.symbol for row in rows} == set(exact)
    for row in rows:
        gaps = exact[row.symbol]
        assert (row.gaps, row.min_ms, row.max_ms) == (len(gaps), gaps[0], gaps[-1])
        for estimate, quantile in (
            (row.p25_ms, 0.25),
            (row.p50_ms, 0.5),
            (row.p75_ms, 0.75),
        ):
            assert_within_one_percent_of_rank(estimate, gaps, quantile)


def test_execution_medians_count_every_order(spark, data_dir):
    sql = f"SELECT instrument, count(*) FROM ({feeds_sql.REPLICATED_ORDERS}) GROUP BY 1 ORDER BY 1"
    counts = feeds.approx_execution_medians(spark, data_dir).select(
        "instrument", "order_count"
    )
    assert_rows(counts, connect(data_dir).sql(sql).fetchall())


@pytest.mark.parametrize("measure", ["latency", "divergence"])
def test_execution_medians(spark, data_dir, measure):
    exact = fetch_sorted_values(
        data_dir, feeds_sql.REPLICATED_ORDERS, "instrument", measure
    )
    rows = feeds.approx_execution_medians(spark, data_dir).collect()
    assert {row.instrument for row in rows} == set(exact)
    for row in rows:
        assert_within_one_percent_of_rank(
            row[f"median_{measure}"], exact[row.instrument], 0.5
        )


def test_product_counts(spark, data_dir):
    sql = "SELECT last_day(quote_date), count(*), count(DISTINCT symbol) FROM daily_quotes GROUP BY 1 ORDER BY 1"
    expected = [
        (month, row_count, pytest.approx(n, rel=0.05))
        for month, row_count, n in connect(data_dir).sql(sql).fetchall()
    ]
    assert [
        tuple(row)
        for row in sorted(quotes.approx_product_counts(spark, data_dir).collect())
    ] == expected


def test_large_product_count_is_unaffected_by_duplicates_and_row_order(spark):
    quote_date = lit("2021-06-01").cast("date").alias("quote_date")
    quotes_df = spark.range(100_000, numPartitions=1).select(
        col("id").cast("string").alias("symbol"), quote_date
    )
    baseline, duplicated = (
        monthly_product_counts(df).first()
        for df in (quotes_df, quotes_df.union(quotes_df).repartition(7))
    )
    assert (
        baseline.approx_products
        == duplicated.approx_products
        == pytest.approx(100_000, rel=0.05)
    )
