"""Test screens, baskets and account selections."""

import numpy as np
import pandas as pd
import pytest

from tests.builders import make_quotes, random_walk, weekday
from tests.compare import assert_rows
from tickwright.operators import diversification, screening
from tickwright.operators.rows import create_local_dataframe
from tickwright.operators.screening import Rule
from tickwright.sources.tables import SCHEMAS

METRIC_SCHEMA = (
    "symbol string, metric string, metric_period string, metric_value double"
)


def test_quote_metrics_exclude_incomplete_day(spark):
    metrics = screening.compute_quote_metrics(
        make_quotes(spark, {"A": [100, 120, 90, 110, 1]}), weekday(4)
    )
    all_time_metrics = metrics.where("metric_period = 'actual'").select(
        "metric", "metric_value"
    )
    assert_rows(
        all_time_metrics,
        [
            ("days_listed", 4.0),
            ("drawdown", -25.0),
            ("return", 10.0),
            ("return_drawdown", 0.4),
        ],
    )


def test_screen_requires_all_rules_with_inclusive_bounds(spark):
    rows = [
        ("A", "return", "1m", 4.9999999999),
        ("B", "return", "1m", 7.0),
        ("A", "Os", "actual", 10.0),
    ]
    metrics = create_local_dataframe(spark, METRIC_SCHEMA, rows)
    screens = {
        "both": [Rule("return", 5, None, "1m"), Rule("Os", 8, 10)],
        "none": [Rule("return", 5, None)],
    }
    rules = screening.create_rules_table(spark, screens)
    members = screening.apply_screens(metrics, rules, metrics.select("symbol"))
    assert_rows(members, [("both", "A")])
    assert_rows(
        screening.count_screen_members(members, rules), [("both", 1), ("none", 0)]
    )


def test_required_history_is_determined_by_longest_rule_period():
    assert (
        screening.get_required_history_days(
            [Rule("return", 0, 1, "1m"), Rule("drawdown", 0, 1, "6m"), Rule("Os", 0, 1)]
        )
        == 186
    )
    assert (
        screening.get_required_history_days(
            [Rule("return", 0, 1, "1m"), Rule("days_listed", 0, 1)]
        )
        is None
    )


def test_pagination_respects_sort_metric_and_direction(spark):
    members = create_local_dataframe(
        spark, "screen string, symbol string", [("all", symbol) for symbol in "ABCDE"]
    )
    values = {"B": 3, "C": 1, "D": 1, "E": 2}
    metrics = create_local_dataframe(
        spark,
        METRIC_SCHEMA,
        [(symbol, "var", "actual", value) for symbol, value in values.items()],
    )
    ranked = screening.rank_members(
        members, metrics, "var", "actual", descending=False, page_size=2
    )
    assert_rows(
        screening.select_pages(ranked, 1, onwards=False).select("place", "symbol"),
        [(3, "E"), (4, "B")],
    )
    assert_rows(
        screening.select_pages(ranked, 1).select("place", "symbol"),
        [(3, "E"), (4, "B"), (5, "A")],
    )


def reference_greedy_basket(series, size):
    """Greedily select an uncorrelated basket in pandas, scoring every remaining candidate at each step."""
    prices = pd.DataFrame(series, dtype=float)
    returns = np.log(prices / prices.shift())
    returns = returns.loc[:, (returns.fillna(0) != 0).sum() >= 100]
    abs_correlations = returns.corr(min_periods=21).abs().fillna(1.0)
    steps = [
        (
            min(returns, key=lambda symbol: (-round(returns[symbol].sum(), 9), symbol)),
            None,
        )
    ]
    while len(steps) < min(size, returns.shape[1]):
        selected = [symbol for symbol, _ in steps]
        max_correlations = abs_correlations[selected].drop(selected).max(axis=1)
        steps.append(
            min(max_correlations.items(), key=lambda item: (round(item[1], 9), item[0]))
        )
    return [(step_no, *step) for step_no, step in enumerate(steps, 1)]


@pytest.mark.parametrize(
    ("products", "size", "shortlist_size"), [(60, 10, 8), (3, 20, 100), (3, 20, 1)]
)
def test_uncorrelated_basket_matches_reference_regardless_of_shortlist_size(
    spark, products, size, shortlist_size
):
    series = {f"S{seed:02d}": random_walk(240, seed) for seed in range(products)}
    series |= {
        "TWIN": series["S01"],
        "EARLY": random_walk(120, 98) + [None] * 120,
        "LATE": [None] * 110 + random_walk(130, 99),
        "DOUBLING": [2.0**-day for day in range(240)],
        "FLAT": [100.0] * 240,
    }
    basket = diversification.select_uncorrelated_basket(
        make_quotes(spark, series), size, shortlist_size=shortlist_size
    )
    assert_rows(basket, reference_greedy_basket(series, size))


@pytest.fixture
def records(spark):
    versions = [
        (1, "open", "A"),
        (2, "open", "A"),
        (2, "closed", "A"),
        (3, "open", "B"),
        (4, "open", "A"),
    ]
    versions.append((5, "OPEN", "A"))
    rows = [
        (seq, 7, "trade", record_id, symbol, status, None)
        for seq, (record_id, status, symbol) in enumerate(versions)
    ]
    return create_local_dataframe(
        spark,
        SCHEMAS["account_records"],
        [*rows, (9, 8, "position", 6, "A", None, None)],
    )
