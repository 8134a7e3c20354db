"""Tests for the bid/ask book, bar aggregation and tick feed audits."""

import datetime as dt
from math import nan

import pytest
from pyspark.sql.functions import minute

from tests.builders import parse_timestamp, make_ticks
from tests.compare import assert_rows, assert_same_table
from tickwright.operators import audit, bars, book, candles
from tickwright.operators.rows import (
    select_columns,
    create_local_dataframe,
    filter_time_range,
)
from tickwright.sources.tables import read_table

FIRST_BAR = (1.10005, 1.1002, 1.1, 1.1, 0.0003)
LAST_BAR = (1.09995, 1.09995, 1.09995, 1.09995, 0.0005)


@pytest.fixture
def ticks(spark):
    rows = [
        ("00:00:01", "ASK", 1.1001),
        ("00:00:05", "BID", 1.1),
        ("00:00:30", "ASK", 1.1003),
        ("00:00:30", "BID", 1.1001),
        ("00:00:50", "BID", 1.0997),
        ("00:02:10", "ASK", 1.1002),
    ]
    return make_ticks(spark, rows)


@pytest.fixture
def priced_book(ticks):
    return book.with_mid_and_spread(book.merge_bid_ask(ticks))


def test_minute_bars_start_once_both_sides_have_ticked(priced_book):
    minute_bars = bars.time_bars(priced_book, "1m").drop("symbol")
    assert_rows(
        minute_bars,
        [
            (parse_timestamp("00:00"), *FIRST_BAR, 3),
            (parse_timestamp("00:02"), *LAST_BAR, 1),
        ],
    )


def test_empty_bucket_is_kept_filled_or_dropped(priced_book):
    filled_bars = bars.fill_empty_bars(bars.time_bars(priced_book, "1m"), "1m")
    empty_bucket = filled_bars.filter(minute("ts") == 1).drop("symbol", "ts")
    assert_rows(
        empty_bucket,
        [("fill", *FIRST_BAR, 0), ("keep", None, None, None, None, None, 0)],
    )
    with pytest.raises(ValueError, match="Fill modes"):
        bars.fill_empty_bars(filled_bars, "1m", ["pad"])


def test_invalid_correction_keeps_row_and_forward_fills_price(spark):
    rows = [
        ("00:00", "ASK", 2.0),
        ("00:00", "BID", 1.0),
        ("05:00", "BID", 1.5),
        ("05:00", "BID", nan),
    ]
    merged = book.merge_bid_ask(make_ticks(spark, rows)).select(
        "ts", "ask_price", "bid_price"
    )
    assert_rows(
        merged,
        [(parse_timestamp("00:00"), 2.0, 1.0), (parse_timestamp("05:00"), 2.0, 1.0)],
    )


def test_book_is_independent_of_slice_size(spark, odd_dir):
    ticks = read_table(spark, odd_dir, "fx_ticks")
    assert_same_table(
        book.book_with_gaps(ticks, rows_per_slice=1).toArrow(),
        book.book_with_gaps(ticks).toArrow(),
    )


def test_book_for_time_range_matches_filtered_full_book(spark, odd_dir):
    ticks = read_table(spark, odd_dir, "fx_ticks")
    time_range = ("2021-05-30 21:00:00.001", "2021-06-15")
    expected = filter_time_range(book.book_with_gaps(ticks), *time_range)
    assert_same_table(
        book.book_with_gaps(ticks, *time_range).toArrow(), expected.toArrow()
    )


def test_time_range_carries_forward_prior_state(ticks):
    merged = book.merge_bid_ask(ticks, "2021-06-01 00:00:50", "2021-06-01 00:02:10")
    selected = select_columns(merged, ["ts"], ["bid_price", "unknown", "ask_price"])
    assert_rows(selected, [(parse_timestamp("00:00:50"), 1.0997, None, 1.1003)])
    assert select_columns(merged, ["ts"], []).columns == merged.columns


@pytest.mark.parametrize(
    ("precision", "expected"),
    [
        (
            "D",
            {
                "2021-05-28 22:00": 1,
                "2021-05-29 22:00": 1,
                "2021-05-30 22:00": 1,
                "2021-05-31 22:00": 1,
            },
        ),
        ("W", {"2021-05-23 22:00": 2, "2021-05-30 22:00": 2}),
        ("B", {"2021-05-28": 2, "2021-05-31": 1, "2021-06-01": 1}),
        ("C", {"2021-05-28": 3, "2021-06-01": 1}),
        ("1mn", {"2021-05-01": 3, "2021-06-01": 1}),
    ],
)
def test_sessions_start_in_the_evening_and_roll_up_to_business_days(
    spark, precision, expected
):
    timestamps = [
        "2021-05-28 22:30",
        "2021-05-30 21:59",
        "2021-05-30 22:00",
        "2021-06-01 21:59",
    ]
    schema = "symbol string, ts timestamp_ntz, mid double, spread double"
    df = create_local_dataframe(
        spark, schema, [("A", parse_timestamp(ts), 1, 0) for ts in timestamps]
    )
    resampled = bars.resample(df, precision, holidays=[dt.date(2021, 5, 31)])
    assert_rows(
        resampled.select("ts", "volume"),
        [(parse_timestamp(start), volume) for start, volume in expected.items()],
    )


def test_tick_precision_returns_book_unchanged(priced_book):
    assert bars.resample(priced_book, "tick") is priced_book


def test_gap_statistics_interpolate_and_prefer_the_smaller_mode(ticks):
    statistics = audit.gap_statistics(audit.count_gaps(book.book_with_gaps(ticks)))
    selected = statistics.select("gaps", "p25_ms", "p50_ms", "mode_ms", "mode_count")
    assert_rows(selected, [(3, 22_500.0, 25_000.0, 20_000.0, 1)])


def test_explicit_time_bounds_override_trailing_span(spark):
    days = ["2021-04-30", "2021-05-01", "2021-05-31", "2021-06-01"]
    quotes = create_local_dataframe(
        spark, "ts timestamp_ntz", [(parse_timestamp(day),) for day in days]
    )
    assert_rows(
        candles.select_span(quotes, span="1M", as_of="2021-06-01"),
        [(parse_timestamp(days[1]),), (parse_timestamp(days[2]),)],
    )
    assert_rows(
        candles.select_span(quotes, end=days[1], span="1D", as_of="2021-06-01"),
        [(parse_timestamp(days[0]),)],
    )
    with pytest.raises(ValueError, match="Spans are"):
        candles.select_span(quotes, span="5Y")
