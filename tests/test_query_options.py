"""Test the options and fixed parameters of built-in queries on small synthetic tables."""

import datetime as dt

import pytest
from pyspark.sql.functions import lit

from tests.builders import parse_timestamp, make_quotes, make_ticks, weekday
from tests.compare import assert_matches_sql, assert_rows
from tickwright.operators import ledger
from tickwright.operators.rows import create_local_dataframe
from tickwright.plans import backtests, backtests_sql, feeds, ticks
from tickwright.sources.tables import SCHEMAS, read_table
from tickwright.sources.volatility import read_volatility_csv


@pytest.fixture
def folder_with(spark, tmp_path):
    def write_quotes(series):
        quotes = make_quotes(spark, series).withColumn("seq", lit(1).cast("long"))
        quotes.write.parquet(f"{tmp_path}/daily_quotes.parquet")
        return str(tmp_path)

    return write_quotes


def test_daily_bars_and_volatility_respect_start_hour(spark, tmp_path):
    prices = [
        ("06:00", "ASK", 3.0),
        ("06:59", "BID", 1.0),
        ("07:00", "BID", 5.0),
        ("22:00", "BID", 5.0),
    ]
    make_ticks(spark, prices).write.parquet(f"{tmp_path}/fx_ticks.parquet")
    instruments = create_local_dataframe(
        spark, SCHEMAS["fx_instruments"], [("EURUSD", 5, ["mine"])]
    )
    instruments.write.parquet(f"{tmp_path}/fx_instruments.parquet")
    data_dir = str(tmp_path)
    june_1 = dt.date(2021, 6, 1)
    june_2 = dt.date(2021, 6, 2)

    assert_rows(
        ticks.ohlc_bars(spark, data_dir, "24H").select("ts"),
        [(parse_timestamp("2021-05-31 22:00"),), (parse_timestamp("22:00"),)],
    )
    assert_rows(
        ticks.ohlc_bars(spark, data_dir, "24h", 7).select("ts"),
        [(parse_timestamp("2021-05-31 07:00"),), (parse_timestamp("07:00"),)],
    )
    daily_bars = ticks.business_day_bars(spark, data_dir, start_hour=7).filter(
        "calendar = 'B'"
    )
    assert_rows(
        daily_bars.select("business_date", "volume"), [(june_1, 1), (june_2, 2)]
    )
    ticks.ticks_to_volatility(spark, data_dir, "mine", 7, data_dir)
    assert_rows(
        read_volatility_csv(spark, f"{data_dir}/market_volatility/*"),
        [(june_2, 0.693147180559945)],
    )


def test_quote_candles_filter_by_ticker_and_suffix(spark, tmp_path):
    symbols = ["A.4.1", "A.5.1", "AB.5.1"]
    paths = [
        f"{symbol.split('.')[0]}/quotes/2021-06/{symbol}_2021-06-01.csv.gz"
        for symbol in symbols
    ]
    lines = [
        (index, path, f"1622505600000,{index}") for index, path in enumerate(paths)
    ]
    create_local_dataframe(spark, SCHEMAS["feed_lines"], lines).write.parquet(
        f"{tmp_path}/feed_lines.parquet"
    )
    candles = feeds.quote_candles(
        spark, str(tmp_path), ["1d"], tickers=["a"], suffix="5.1"
    )
    assert_rows(candles.select("ticker", "close"), [("A", 1.0)])


def test_sweep_correlations_read_volatility_from_csv(spark, odd_dir, tmp_path):
    read_table(spark, odd_dir, "daily_quotes").write.parquet(
        f"{tmp_path}/daily_quotes.parquet"
    )
    read_table(spark, odd_dir, "market_volatility").write.csv(
        f"{tmp_path}/volatility", header=True
    )
    actual = backtests.sweep_correlations(
        spark, str(tmp_path), volatility_csv=f"{tmp_path}/volatility"
    )
    assert_matches_sql(actual, backtests_sql.SWEEP_CORRELATIONS, odd_dir)


def test_ledger_caps_sells_at_position_and_charges_fee_on_high_water_mark(
    spark, many_partitions
):
    orders = [
        (0, "SELL", 50),
        (1, "BUY", 1000),
        (3, "SELL", 1e15),
        (3, "BUY", 200),
        (3, "SELL", 100),
        (9, "BUY", 1),
    ]
    schema = "account_id long, symbol string, side string, amount double, day date, logged_at date, payload_id long"
    rows = [
        (1, "A", side, amount, weekday(day), weekday(day), i)
        for i, (day, side, amount) in enumerate(orders)
    ]
    quotes = make_quotes(spark, {"A": [90, None, 100, 200, 100]})
    daily_ledger = ledger.build_daily_ledger(
        create_local_dataframe(spark, schema, rows), quotes, cost=0.01
    )
    expected = [
        (weekday(2), 10.0, -10.0, 0.0),
        (weekday(3), 0.5, 967.0, 193.4),
        (weekday(4), 0.5, 917.0, 193.4),
    ]
    assert_rows(
        daily_ledger.select("quote_date", "units", "profit", "performance_fee"),
        expected,
    )
