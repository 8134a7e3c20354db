"""Tests for column expressions."""

import datetime as dt
from math import inf, nan

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from tests.builders import parse_timestamp
from tickwright.functions import json, market, numbers, text, times
from tickwright.operators.rows import create_local_dataframe


@pytest.fixture
def apply(spark):
    """Return a helper that applies a column function to a list of values and collects the results."""

    def evaluate(function, data_type, values):
        df = create_local_dataframe(
            spark, f"value {data_type}", [(value,) for value in values]
        )
        return [row[0] for row in df.select(function(col("value"))).collect()]

    return evaluate


def test_finite_converts_nan_and_infinity_to_null(apply):
    assert apply(numbers.finite, "double", [1.5, nan, inf, -inf, None]) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_safe_divide_returns_zero_for_zero_divisor(apply):
    assert apply(
        lambda divisor: numbers.safe_divide(lit(3.0), divisor), "int", [2, 0, None]
    ) == [1.5, 0.0, None]


def test_mid_prices_round_like_numpy_on_ties(apply):
    asks = (np.arange(110_001, 110_400, 2) / 1e5).tolist()
    mids = apply(lambda ask: market.mid_price(ask, lit(1.1), lit(1e5)), "double", asks)
    assert mids == ((np.array(asks) + 1.1) / 2).round(5).tolist()


def test_parse_number_accepts_only_finite_decimals(apply):
    assert apply(text.parse_number, "string", ["5", "5.", "-.5", "5e3"]) == [
        5.0,
        5.0,
        -0.5,
        5000.0,
    ]
    assert set(
        apply(
            text.parse_number,
            "string",
            [" 5", "5\n", "5d", "NaN", "1e999", "0x10", "", ".", None],
        )
    ) == {None}


def test_strict_parsing_error_includes_invalid_value(apply):
    assert apply(
        lambda value: text.parse_number(value, strict=True), "string", ["2", None]
    ) == [2.0, None]
    with pytest.raises(SparkRuntimeException, match="Not a number: n/a"):
        apply(lambda value: text.parse_number(value, strict=True), "string", ["n/a"])


def test_epoch_times_round_trip_even_in_session_timezone_dst_gap(apply):
    millis = [-1, 0, 1_615_689_000_123]
    timestamps = [
        parse_timestamp("1969-12-31 23:59:59.999"),
        parse_timestamp("1970-01-01"),
        parse_timestamp("2021-03-14 02:30:00.123"),
    ]
    assert apply(times.from_epoch_millis, "long", [*millis, 2**63 - 1]) == [
        *timestamps,
        None,
    ]
    assert apply(times.to_epoch_millis, "timestamp_ntz", timestamps) == millis
    assert apply(times.from_epoch_seconds, "long", [60, 2**62]) == [
        parse_timestamp("1970-01-01 00:01"),
        None,
    ]


def test_time_literal_with_offset_is_converted_to_utc(apply):
    assert apply(
        lambda _: times.time_literal("2021-06-01T02:00+02:00"), "int", [0]
    ) == [parse_timestamp("00:00")]


@pytest.mark.parametrize("size", ["10s", "5m", "4h", "1d", "1w"])
def test_bucket_start_matches_window_start(apply, size):
    timestamps = [
        parse_timestamp("1969-12-31 23:59:59.5"),
        parse_timestamp("2021-03-14 02:30"),
        parse_timestamp("2021-05-31"),
        parse_timestamp("2021-05-30 23:59:59.999999"),
    ]
    starts = apply(lambda ts: times.bucket_start(ts, size), "timestamp_ntz", timestamps)
    assert starts == apply(
        lambda ts: times.window_start(ts, size), "timestamp_ntz", timestamps
    )
    duration = dt.timedelta(seconds=times.size_in_seconds(size))
    assert all(
        start <= timestamp < start + duration
        for start, timestamp in zip(starts, timestamps)
    )


def test_rejects_unknown_bucket_size():
    with pytest.raises(ValueError, match="Unknown bucket size"):
        times.size_in_seconds("0m")


def test_market_is_open_122_hours_a_week(apply):
    hours = [
        parse_timestamp("2021-05-31") + dt.timedelta(hours=hour) for hour in range(168)
    ]
    assert sum(apply(market.is_market_open, "timestamp_ntz", hours)) == 122
    boundaries = [
        parse_timestamp("2021-06-04 22:59"),
        parse_timestamp("2021-06-04 23:00"),
        parse_timestamp("2021-06-06 20:59"),
        parse_timestamp("2021-06-06 21:00"),
    ]
    assert apply(market.is_market_open, "timestamp_ntz", boundaries) == [
        True,
        False,
        False,
        True,
    ]


def test_latest_business_day_skips_weekends_and_holidays(apply):
    easter_holidays = [dt.date(2021, 4, 2), dt.date(2021, 4, 5)]
    days = [dt.date(2021, 4, day) for day in range(1, 7)]
    assert apply(
        lambda day: market.latest_business_day(day, easter_holidays), "date", days
    ) == [days[0]] * 5 + [days[5]]


def test_symbol_splits_at_first_dot(apply):
    assert apply(market.ticker_of, "string", ["AB.4.1", "AB"]) == ["AB", "AB"]
    assert apply(market.risk_suffix_of, "string", ["AB.4.1", "AB.", "AB"]) == [
        "4.1",
        "",
        None,
    ]


def test_is_one_value_rejects_malformed_json_and_trailing_content(apply):
    # The malformed inputs are synthetic.
    valid = [
        ' {"a": 1}\n',
        '{"a": 1, "a": {"k": 1, "k": 2}}',
        "null",
        '"text"',
        "5",
        "[]",
    ]
    trailing_content = [
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1},2',
        '{"a": 1},"end of document"',
        '{"a": 1},"x"]',
        '{"a":1},"x":1',
    ]
    malformed = ['{"a": 1', "{'a': 1}", "[NaN]", "[1,]", '["\\q"]', "01", "", None]
    assert (
        apply(json.is_one_value, "string", valid + trailing_content + malformed)
        == [True] * 6 + [False] * 14
    )
