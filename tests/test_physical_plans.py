"""Test physical plan properties that affect performance on large tables."""

import re
from functools import partial

import pytest

from tickwright.plans import backtests, feeds, quotes, screens, ticks


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "query",
    [
        ticks.intraday_bars,
        ticks.tick_integrity_audit,
        quotes.align_quote_panel,
        quotes.return_features,
        backtests.top_n_sweep,
        backtests.survivorship_bias,
        screens.screening_metrics,
    ],
)
def test_query_deduplicates_in_one_scan_without_cross_joins_or_python_udfs(
    spark, odd_dir, query
):
    plan = get_final_plan(query(spark, odd_dir))
    assert len(re.findall(r"FileScan parquet \[seq#", plan)) == 1
    assert not re.search("Cartesian|NestedLoop|Python|Arrow|Pandas", plan)


def test_merge_bid_ask_windows_by_slice_after_partial_aggregation(spark, odd_dir):
    plan = get_final_plan(ticks.merge_bid_ask(spark, odd_dir))
    assert re.search(r"hashpartitioning\(slice#\d+, symbol#\d+", plan)
    assert "partial_max_by" in plan
    assert "fetched_at" not in plan


def test_top_n_sweep_applies_window_group_limit_before_shuffle(spark, odd_dir):
    assert re.search(
        r"WindowGroupLimit .* 100, Partial",
        get_final_plan(backtests.top_n_sweep(spark, odd_dir)),
    )


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (quotes.recent_active_quotes, "GreaterThanOrEqual(quote_date,2020-10-25)"),
        (quotes.wide_quote_panel, "In(symbol,"),
        pytest.param(
            partial(feeds.quote_candles, tickers=["a"]),
            "StringStartsWith(file_path,A/)",
            id="candles",
        ),
        (ticks.book_time_range, "LessThan(ts,2021-06-15"),
    ],
)
def test_predicates_are_pushed_down_to_scan(spark, odd_dir, capsys, query, pushed):
    query(spark, odd_dir).explain("formatted")
    assert pushed in capsys.readouterr().out
