"""Default dates, symbol lists and shared input readers for the built-in queries."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators.panel import get_valid_quotes, filter_weekdays
from tickwright.operators.rows import Symbols, select_symbols
from tickwright.sources.tables import read_table

AS_OF = dt.date(2021, 6, 22)
YEAR_BEFORE = AS_OF.replace(year=AS_OF.year - 1)
FIRST_TICK_DAY = dt.date(2021, 5, 21)
LAST_TICK_DAY = dt.date(2021, 6, 21)
RESEARCH_START = dt.date(2014, 1, 1)
WATCHLIST = "majors"
FOLLOWED_PRODUCTS = ("AXQV.4.1", "EKZW.4.12", "IJVQ.4.7", "OQXK.4.20", "UZJX.4.24")


def read_quotes(
    spark: SparkSession, data_dir: str, symbols: Symbols | None = None
) -> DataFrame:
    """Read valid daily quotes, including weekends, optionally filtered by symbol.

    A list of symbols is pushed down to the scan. A DataFrame of symbols is joined after deduplication, so that a hot
    symbol's duplicates do not skew the join; Spark pushes the join down to the scan if the DataFrame is small.
    """
    daily_quotes = read_table(spark, data_dir, "daily_quotes")
    if isinstance(symbols, DataFrame):
        return select_symbols(get_valid_quotes(daily_quotes), symbols)
    return get_valid_quotes(select_symbols(daily_quotes, symbols))


def read_weekday_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid daily quotes for Monday to Friday."""
    return filter_weekdays(read_quotes(spark, data_dir))
