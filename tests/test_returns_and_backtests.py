"""Test returns, momentum picks and backtests on cases small enough to verify by hand."""

import datetime as dt
from math import exp, log

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.builders import make_quotes, random_walk, weekday
from tests.compare import assert_rows, assert_same_table
from tickwright.operators import momentum, panel, research, returns
from tickwright.operators.momentum import Strategy
from tickwright.operators.rows import create_local_dataframe
from tickwright.plans.backtests import score_return_model
from tickwright.plans.defaults import read_weekday_quotes
from tickwright.sources.tables import SCHEMAS, SCORE_COLUMNS, read_table


@pytest.fixture
def quotes_with_hole(spark):
    return make_quotes(spark, {"A": [100, None, 110, 121], "CALENDAR": [1, 1, 1, 1, 1]})


def collect_column_values(df, column):
    return [
        row[column]
        for row in df.where(col("symbol") == "A").orderBy("quote_date").collect()
    ]


def test_missing_quote_drops_two_log_returns_but_is_forward_filled_for_simple_returns(
    quotes_with_hole,
):
    assert collect_column_values(
        returns.compute_log_returns(quotes_with_hole), "quote_date"
    ) == [weekday(3)]
    simple_returns = returns.compute_simple_returns(quotes_with_hole)
    assert collect_column_values(simple_returns, "simple_return") == pytest.approx(
        [None, 0, 0.1, 0.1, 0]
    )
    assert collect_column_values(simple_returns, "compounded_return") == pytest.approx(
        [None, 0, 0.1, 0.21, 0.21]
    )


@pytest.mark.parametrize(("shift", "days"), [(1, [4]), (-2, [1]), (2, [])])
def test_log_returns_shift_along_shared_calendar(quotes_with_hole, shift, days):
    assert collect_column_values(
        returns.compute_log_returns(quotes_with_hole, shift), "quote_date"
    ) == [weekday(day) for day in days]


def test_align_to_calendar_fills_forward_and_backward(quotes_with_hole):
    aligned = panel.align_to_calendar(quotes_with_hole)
    assert collect_column_values(aligned, "forward_quote") == [100, 100, 110, 121, 121]
    assert collect_column_values(aligned, "backward_quote") == [
        100,
        110,
        110,
        121,
        None,
    ]


def test_products_with_same_ticker_get_unique_column_names():
    assert list(panel.column_names(["AB.4.1", "CD.4.1", "AB.4.12"]).values()) == [
        "ab_4_1",
        "cd",
        "ab_4_12",
    ]


@pytest.mark.parametrize(
    ("second_day", "picked"),
    [
        ([103, 102, 101], "AB"),
        ([101, 102, 103], "CB"),
        ([102, 102, 102], "AB"),
        ([103, 100, 99], ""),
        ([103, None, None], ""),
    ],
)
def test_picks_require_n_positive_returns_and_break_ties_by_symbol(
    spark, second_day, picked
):
    quotes = make_quotes(
        spark, {symbol: [100, quote, 50] for symbol, quote in zip("ABC", second_day)}
    )
    assert_rows(
        momentum.select_picks(quotes, "D", 2).select("pick_rank", "symbol"),
        list(enumerate(picked, 1)),
    )


def test_backtest_uses_next_period_return_net_of_transaction_cost(spark):
    quotes = make_quotes(spark, {"A": [100, 110, 99, 108.9, 108.9]})
    net_return = log(1.1) - log(1.002)
    result = momentum.run_backtest(quotes, Strategy(["D"], [1])).select(
        "period_end", "period_return"
    )
    assert_rows(
        result, [(weekday(day), net_return if day == 2 else 0.0) for day in range(5)]
    )


def test_zero_payoff_lead_uses_same_period_return(spark):
    strategy = Strategy(["D"], [1], cost=0.0, payoff_lead=0)
    result = momentum.run_backtest(
        make_quotes(spark, {"A": [100, 110, 99]}), strategy
    ).select("period_end", "period_return")
    assert_rows(result, [(weekday(0), 0.0), (weekday(1), 0.0), (weekday(2), log(0.9))])


def test_cumulative_return_recovers_after_clipping_at_lower_bound(spark):
    series = {
        f"S{day}": [None] * day + [1, 2, 1, exp(payoff)]
        for day, payoff in enumerate([-0.7, -0.6, 0.5])
    }
    curve = (
        momentum.run_backtest(
            make_quotes(spark, series), Strategy(["D"], [1], cost=0.0)
        )
        .orderBy("period_end")
        .collect()
    )
    assert [row.cumulative_return for row in curve] == pytest.approx(
        [0, 0, -0.7, -1, -0.8, -0.8]
    )


def test_picks_have_no_lookahead_bias(spark):
    original = {f"S{seed}": random_walk(30, seed) for seed in range(12)}
    modified = {
        symbol: prices[:20] + prices[:19:-1] for symbol, prices in original.items()
    }

    def get_picks_through_cutoff(series):
        picks = momentum.select_picks(make_quotes(spark, series), "D", 3).where(
            col("period_end") <= weekday(20)
        )
        return picks.select("period_end", "pick_rank", "symbol").toArrow()

    assert_same_table(
        get_picks_through_cutoff(original), get_picks_through_cutoff(modified)
    )


@pytest.mark.parametrize(
    "options", [{"timeframes": ["Y"]}, {"sizes": [0]}, {"lookbacks": []}]
)
def test_strategy_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        Strategy(**options)


def test_score_examples_pair_month_end_scores_with_next_month_return(spark):
    versions = [(1, 29, 1.0), (3, 29, float("nan")), (4, 28, 2.0)]
    rows = [
        (seq, "A", dt.datetime(2021, 1, day), score, *[seq] * 13, None, None)
        for seq, day, score in versions
    ]
    quotes = make_quotes(spark, {"A": [100] * 20 + [90] * 19 + [110]})
    examples = research.build_score_examples(
        create_local_dataframe(spark, SCHEMAS["product_scores"], rows), quotes
    )
    assert_rows(
        examples.select("period_end", "dp", "ex", "actual"),
        [(dt.date(2021, 1, 31), None, 3.0, log(1.1))],
    )


def test_score_model_matches_least_squares_on_holdout_months(spark, sample_dir):
    scores = read_table(spark, sample_dir, "product_scores")
    quotes = read_weekday_quotes(spark, sample_dir)
    examples = (
        research.build_score_examples(scores, quotes).toPandas().dropna(subset="actual")
    )
    training = examples[examples.period_end < dt.date(2021, 1, 1)]
    holdout = examples.drop(training.index)

    def build_design_matrix(df):
        return (
            df[list(SCORE_COLUMNS)]
            .fillna(training[list(SCORE_COLUMNS)].mean())
            .assign(intercept=1.0)
        )

    coefficients = np.linalg.lstsq(build_design_matrix(training), training.actual)[0]
    predictions = score_return_model(spark, sample_dir).toPandas()
    assert predictions.actual.count() == len(holdout) > 500
    assert predictions.predicted.corr(predictions.actual) == pytest.approx(
        holdout.actual.corr(build_design_matrix(holdout) @ coefficients), abs=1e-3
    )


@pytest.mark.parametrize("split", [dt.date(2021, 1, 1), dt.date(2000, 1, 1)])
def test_predictions_are_finite_and_deterministic_with_little_or_no_training_data(
    spark, odd_dir, split
):
    first_run, second_run = (
        sorted(score_return_model(spark, odd_dir, split).drop("actual").collect())
        for _ in range(2)
    )
    assert first_run == second_run
    assert first_run and np.isfinite([row.predicted for row in first_run]).all()


@pytest.mark.parametrize(
    "training", [[(5.0, 0.1)], [(None, 0.0), (None, 0.2)], [(1.0, 0.1), (2.0, 0.1)]]
)
def test_model_predicts_label_mean_when_training_data_has_no_signal(spark, training):
    schema = ", ".join(
        ["period_end date", *(f"{name} double" for name in (*SCORE_COLUMNS, "actual"))]
    )
    rows = [(weekday(0), *[score] * 14, actual) for score, actual in training] + [
        (weekday(9), *[7.0] * 14, None)
    ]
    predictions = research.predict_returns(
        create_local_dataframe(spark, schema, rows), split=weekday(5)
    )
    assert_rows(predictions.select("predicted"), [(0.1,)])


def test_parameter_sweep_run_matches_standalone_backtest(spark):
    quotes = make_quotes(
        spark, {f"S{seed}": random_walk(80, seed) for seed in range(12)}
    )
    sweep = momentum.run_backtest(quotes, Strategy(sizes=[2, 5, 9], lookbacks=[1, 4]))
    standalone = momentum.run_backtest(quotes, Strategy(["W"], [5], [4]))
    assert_same_table(
        sweep.where("timeframe = 'W' and top_n = 5 and lookback = 4").toArrow(),
        standalone.toArrow(),
    )
