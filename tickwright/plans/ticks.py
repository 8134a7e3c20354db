"""Queries on FX ticks: the bid/ask book, OHLC bars and feed quality audits."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickwright.functions.market import SESSION_START_HOUR, is_market_open
from tickwright.functions.numbers import nan_to_null
from tickwright.jobs.bars import BarFolders, build_bars, minute_bars
from tickwright.operators import audit, bars, book, catalogue
from tickwright.operators.rows import select_columns, select_symbols, filter_time_range
from tickwright.operators.volatility import compute_realised_volatility
from tickwright.plans.defaults import FIRST_TICK_DAY, LAST_TICK_DAY, WATCHLIST
from tickwright.reporting import write_report
from tickwright.sinks.bars import BAR_SCHEMA
from tickwright.sources.tables import read_table
from tickwright.sources.ticks import get_missing_log_files
from tickwright.workspace import materialize, new_run_folder

INTRADAY_SIZES = ("10s", "5m", "15m", "4h")
HOLIDAYS = (dt.date(2021, 5, 31),)
EXPORTED_COLUMNS = ("ask_price", "bid_price", "mid", "spread")


def ticks_to_bars(
    spark: SparkSession,
    data_dir: str,
    watchlist: str = WATCHLIST,
    month: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Merge and audit a watchlist's ticks, append to its minute and hour bar tables, and return the stored bars."""
    ticks = _read_ticks(spark, data_dir)
    instruments = _read_instruments(spark, data_dir)
    symbols = catalogue.get_watchlist_symbols(instruments, watchlist)
    folder = folder or new_run_folder(spark, "bars")
    return build_bars(
        ticks,
        instruments,
        symbols,
        BarFolders.below(folder),
        f"{folder}/reports",
        month,
    )


def append_bars(
    spark: SparkSession,
    data_dir: str,
    watchlist: str = WATCHLIST,
    first_run_at: str = "2021-06-10 12:00:00",
    folder: str | None = None,
) -> DataFrame:
    """Write bars for ticks fetched before `first_run_at`, then for all ticks, without overwriting existing bars."""
    instruments = _read_instruments(spark, data_dir)
    ticks = select_symbols(
        _read_ticks(spark, data_dir),
        catalogue.get_watchlist_symbols(instruments, watchlist),
    )
    output = BarFolders.below(
        folder or new_run_folder(spark, "bars"), schema=f"{BAR_SCHEMA}, run_no int"
    )
    for run_no, fetch_cutoff in enumerate([first_run_at, None], start=1):
        fetched_ticks = filter_time_range(ticks, end=fetch_cutoff, column="fetched_at")
        output.append(minute_bars(fetched_ticks, instruments), run_no=run_no)
    return output.read(spark)


def ticks_to_volatility(
    spark: SparkSession,
    data_dir: str,
    watchlist: str = WATCHLIST,
    start_hour: int = SESSION_START_HOUR,
    folder: str | None = None,
) -> DataFrame:
    """Return realised volatility per pair and session with the portfolio mean; write the mean as CSV for backtests."""
    instruments = _read_instruments(spark, data_dir)
    ticks = select_symbols(
        _read_ticks(spark, data_dir),
        catalogue.get_watchlist_symbols(instruments, watchlist),
    )
    bars_1m = bars.time_bars(
        book.with_mid_and_spread(book.merge_bid_ask(ticks), instruments), "1m"
    )
    session_volatility = materialize(compute_realised_volatility(bars_1m, start_hour))
    portfolio_volatility = session_volatility.groupBy("vol_date").agg(
        F.max("vol_portfolio").alias("vol_portfolio")
    )
    report_df = portfolio_volatility.repartition(1).sortWithinPartitions("vol_date")
    write_report(
        report_df, folder or new_run_folder(spark, "reports"), "market_volatility"
    )
    return session_volatility


def merge_bid_ask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the two-sided book: the latest bid and ask price and size at every tick timestamp."""
    return book.merge_bid_ask(_read_ticks(spark, data_dir))


def book_time_range(
    spark: SparkSession,
    data_dir: str,
    start: str = "2021-06-01",
    end: str = "2021-06-15",
    columns: Sequence[str] = EXPORTED_COLUMNS,
) -> DataFrame:
    """Return the selected book columns for [`start`, `end`), carrying forward state from before the range."""
    book_df = book.merge_bid_ask(_read_ticks(spark, data_dir), start, end)
    return select_columns(
        book.with_mid_and_spread(book_df, _read_instruments(spark, data_dir)),
        ["symbol", "ts"],
        columns,
    )


def ohlc_bars(
    spark: SparkSession,
    data_dir: str,
    precision: str = "5m",
    start_hour: int = SESSION_START_HOUR,
) -> DataFrame:
    """Build OHLC bars at the given precision for every symbol, with mean spread and tick volume."""
    return bars.resample(
        _build_priced_book(spark, data_dir), precision, start_hour, HOLIDAYS
    )


def intraday_bars(
    spark: SparkSession, data_dir: str, sizes: Sequence[str] = INTRADAY_SIZES
) -> DataFrame:
    """Build mid-price bars with tick volume at several intraday bar sizes."""
    return bars.multi_size_bars(_build_priced_book(spark, data_dir), sizes).drop(
        "spread"
    )


def session_bars(
    spark: SparkSession, data_dir: str, start_hour: int = SESSION_START_HOUR
) -> DataFrame:
    """Build daily and weekly bars for sessions that start the previous evening."""
    return bars.session_bars(_build_priced_book(spark, data_dir), start_hour)


def business_day_bars(
    spark: SparkSession,
    data_dir: str,
    holidays: Sequence[dt.date] = HOLIDAYS,
    start_hour: int = SESSION_START_HOUR,
) -> DataFrame:
    """Build business-day bars for calendars `B` (all weekdays) and `C` (weekdays excluding `holidays`)."""
    return bars.business_day_bars(
        _build_priced_book(spark, data_dir), {"B": (), "C": holidays}, start_hour
    )


def fill_empty_bars(
    spark: SparkSession,
    data_dir: str,
    size: str = "1h",
    modes: Sequence[str] = bars.FILL_MODES,
) -> DataFrame:
    """Build bars on a regular time grid, with empty buckets kept, forward-filled or dropped."""
    return bars.fill_empty_bars(
        bars.time_bars(_build_priced_book(spark, data_dir), size), size, modes
    )


def tick_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time in milliseconds between each book update and the previous one."""
    return book.book_with_gaps(_read_ticks(spark, data_dir)).select(
        "symbol", "ts", "gap_ms"
    )


def tick_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics, including the mode, for each symbol's gaps between book updates."""
    return audit.gap_statistics(audit.count_gaps(tick_gaps(spark, data_dir)))


def approx_tick_gap_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each symbol's gaps using a fixed-size sketch."""
    return audit.approximate_gap_quartiles(tick_gaps(spark, data_dir))


def hourly_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean spread by UTC hour of day, to find the hours with high trading costs."""
    return audit.hourly_spread(
        bars.time_bars(book.with_mid_and_spread(merge_bid_ask(spark, data_dir)), "1h")
    )


def missing_tick_hours(
    spark: SparkSession,
    data_dir: str,
    first_day: dt.date = FIRST_TICK_DAY,
    last_day: dt.date = LAST_TICK_DAY,
) -> DataFrame:
    """Find trading hours in which a listed instrument is missing bid or ask ticks, for the next backfill."""
    return audit.find_missing_hours(
        _read_ticks(spark, data_dir),
        _read_instruments(spark, data_dir),
        first_day,
        last_day,
    )


def missing_tick_files(
    spark: SparkSession,
    data_dir: str,
    first_day: dt.date = FIRST_TICK_DAY,
    last_day: dt.date = LAST_TICK_DAY,
) -> DataFrame:
    """Return the path of each missing tick log that needs to be downloaded."""
    return get_missing_log_files(
        missing_tick_hours(spark, data_dir, first_day, last_day)
    )


def fx_trading_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks that fall within FX trading hours."""
    value_columns = [nan_to_null(col(name)).alias(name) for name in ("price", "size")]
    return (
        _read_ticks(spark, data_dir)
        .filter(is_market_open(col("ts")))
        .select("seq", "symbol", "side", "ts", *value_columns)
    )


def _read_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fx_ticks")


def _read_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fx_instruments")


def _build_priced_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return book.with_mid_and_spread(
        merge_bid_ask(spark, data_dir), _read_instruments(spark, data_dir)
    )
