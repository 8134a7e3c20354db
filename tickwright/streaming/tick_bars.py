"""Hourly FX bars, updated incrementally as late and corrected ticks arrive.

Each hour stores its bar, its opening book values and the last book values set by its own ticks. A batch therefore
rebuilds only the hours it has ticks for and any later hours whose opening values it changes.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, hour, lit, unix_date
from pyspark.sql.streaming import StreamingQuery

from tickwright.functions.times import time_literal, window_start
from tickwright.operators import slices
from tickwright.operators.bars import BAR_PRICES, time_bars
from tickwright.operators.book import (
    BOOK_VALUES,
    SIDES,
    slice_book_updates,
    with_mid_and_spread,
)
from tickwright.operators.rows import all_not_null, get_latest_records, union_by_name
from tickwright.operators.slices import OPENING_COL, SLICE_COL
from tickwright.sinks.append import AppendTable
from tickwright.sinks.bars import BAR_SCHEMA
from tickwright.sinks.upsert import UpsertTable
from tickwright.streaming.triggers import start
from tickwright.workspace import Materializer, cached, scratch_tables

_BAR_SIZE = "1h"
_HOUR_KEYS = ["symbol", "hour"]
# Lookback windows for finding a symbol's last stored hour before a batch: one hour, across a weekend, then unbounded.
_LOOKBACKS = (dt.timedelta(hours=1), dt.timedelta(days=4), None)


def start_tick_bars(
    ticks: DataFrame,
    instruments: DataFrame | None,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that stores incoming ticks and upserts the affected bars. Late ticks are never dropped."""
    bid_ask_ticks = ticks.filter(col("side").isin(*SIDES)).select(
        "seq", "symbol", "side", "ts", "price", "size"
    )
    writer = bid_ask_ticks.writeStream.foreachBatch(
        lambda batch_df, _: _process_batch(batch_df, instruments, folder)
    )
    return start(writer, f"{folder}/checkpoint", trigger_interval)


def read_tick_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored bars. An hour has no bar if all its ticks occur before the book has both sides."""
    return (
        hourly_state_table(folder)
        .read(spark)
        .filter(col("volume") > 0)
        .select("symbol", "ts", *BAR_PRICES, "volume")
    )


def hourly_state_table(folder: str) -> UpsertTable:
    """Return the state table: for each symbol and hour with ticks, its bar, opening values and last values set."""
    book_schema = ", ".join(f"{name} double" for name in BOOK_VALUES)
    schema = f"{BAR_SCHEMA}, {book_schema}, {OPENING_COL} struct<{book_schema}>"
    return UpsertTable(f"{folder}/hours", schema, ("symbol", "ts"), clusters=("ts",))


def _tick_table(folder: str) -> AppendTable:
    schema = "seq bigint, symbol string, side string, ts timestamp_ntz, price double, size double, hour_no int"
    return AppendTable(f"{folder}/ticks", schema, ("seq",), partitions=("hour_no",))


def _process_batch(
    batch_df: DataFrame, instruments: DataFrame | None, folder: str
) -> None:
    with scratch_tables(batch_df.sparkSession) as materialize, cached(
        _with_hour_partition(batch_df, "ts")
    ) as incoming_ticks:
        batch_hours = materialize(
            _with_hour(incoming_ticks).select(*_HOUR_KEYS).distinct()
        )
        if batch_hours.isEmpty():
            return
        # On replay the batch is already in the tick table; the copies are deduplicated like any other tick versions.
        updates = materialize(
            _with_hour(
                slice_book_updates(
                    union_by_name(
                        [_read_ticks_for_hours(batch_hours, folder), incoming_ticks]
                    )
                )
            )
        )
        _tick_table(folder).append_new(incoming_ticks)

        stale_hours = materialize(
            _find_stale_hours(batch_hours, updates, folder, materialize)
        )
        dependent_hours = stale_hours.join(batch_hours, _HOUR_KEYS, "left_anti")
        if not dependent_hours.isEmpty():
            updates = union_by_name(
                [
                    updates,
                    _with_hour(
                        slice_book_updates(
                            _read_ticks_for_hours(dependent_hours, folder)
                        )
                    ),
                ]
            )
        bars = time_bars(
            with_mid_and_spread(_build_book(updates, stale_hours), instruments),
            _BAR_SIZE,
        )
        hourly_state_table(folder).upsert(
            stale_hours.withColumnRenamed("hour", "ts").join(
                bars, ["symbol", "ts"], "left"
            )
        )


def _find_stale_hours(
    batch_hours: DataFrame, updates: DataFrame, folder: str, materialize: Materializer
) -> DataFrame:
    """Return the batch's hours and any hours whose opening values have changed, with their current book values."""
    last_values = updates.groupBy(*_HOUR_KEYS).agg(
        *slices.last_non_null_aggs(["ts"], BOOK_VALUES)
    )
    other_hours = _read_hourly_state(
        batch_hours, hourly_state_table(folder), materialize
    ).join(batch_hours, _HOUR_KEYS, "left_anti")
    return (
        union_by_name(
            [
                other_hours.withColumnRenamed(OPENING_COL, "built_from"),
                last_values.withColumn("is_settled", lit(False)),
            ]
        )
        .withColumnRenamed("hour", SLICE_COL)
        .withColumn(OPENING_COL, slices.build_opening_struct(["symbol"], BOOK_VALUES))
        .filter(~col("is_settled") & ~col(OPENING_COL).eqNullSafe(col("built_from")))
        .select("symbol", col(SLICE_COL).alias("hour"), *BOOK_VALUES, OPENING_COL)
    )


def _read_hourly_state(
    batch_hours: DataFrame, table: UpsertTable, materialize: Materializer
) -> DataFrame:
    """Read the state of each symbol in the batch, starting at the last stored hour before its first batch hour.

    That preceding hour is flagged `is_settled` and holds all book values known at the end of the hour.
    """
    spark = batch_hours.sparkSession
    state_columns = [*BOOK_VALUES, OPENING_COL]
    stored_hours = table.read(spark).select(
        "symbol", col("ts").alias("hour"), *state_columns
    )
    if not table.exists(spark):
        return stored_hours.withColumn("is_settled", lit(False))
    first_hours = batch_hours.groupBy("symbol").agg(F.min("hour").alias("first_hour"))
    min_hour = batch_hours.agg(F.min("hour")).first()[0]
    for lookback in _LOOKBACKS:
        recent_hours = (
            stored_hours
            if lookback is None
            else stored_hours.filter(col("hour") >= time_literal(min_hour) - lookback)
        )
        candidate_hours = materialize(
            recent_hours.join(first_hours, "symbol").withColumn(
                "is_settled", col("hour") < col("first_hour")
            )
        )
        if (
            lookback is None
            or first_hours.join(
                candidate_hours.filter("is_settled"), "symbol", "left_anti"
            ).isEmpty()
        ):
            break
    preceding_hours = get_latest_records(
        candidate_hours.filter("is_settled"),
        ["symbol", "is_settled"],
        ["hour"],
        ["hour", *state_columns],
    )
    return union_by_name(
        [
            _fill_from_opening_values(preceding_hours),
            candidate_hours.filter(~col("is_settled")),
        ]
    )


def _build_book(updates: DataFrame, hours: DataFrame) -> DataFrame:
    """Forward-fill each hour separately, as hours may not be adjacent, then fill nulls from its opening values."""
    filled_df = slices.forward_fill(updates, _HOUR_KEYS, ["ts"], BOOK_VALUES)
    book = _fill_from_opening_values(
        filled_df.join(hours.select(*_HOUR_KEYS, OPENING_COL), _HOUR_KEYS, "left")
    )
    return book.filter(all_not_null(BOOK_VALUES))


def _fill_from_opening_values(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: coalesce(name, f"{OPENING_COL}.{name}") for name in BOOK_VALUES}
    )


def _read_ticks_for_hours(hours: DataFrame, folder: str) -> DataFrame:
    candidate_ticks = _tick_table(folder).read_around(
        _with_hour_partition(hours, "hour")
    )
    return _with_hour(candidate_ticks).join(hours, _HOUR_KEYS, "left_semi")


def _with_hour(df: DataFrame) -> DataFrame:
    return df.withColumn("hour", window_start(col("ts"), _BAR_SIZE))


def _with_hour_partition(df: DataFrame, time_column: str) -> DataFrame:
    return df.withColumn(
        "hour_no", unix_date(col(time_column).cast("date")) * 24 + hour(time_column)
    )
