"""Build one-minute bars from the live quote feed.

A message is late if it arrives too long after its event time. Lateness is evaluated per message rather than with a
watermark, which a single future-dated quote would advance past all other quotes.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from tickwright.functions.times import time_literal, window_start
from tickwright.operators.bars import ohlc
from tickwright.operators.rows import build_sort_key, union_by_name, filter_time_range
from tickwright.sinks.upsert import UpsertTable
from tickwright.sources.messages import decode_quotes
from tickwright.streaming.quotes import to_log_entries, quote_log_table
from tickwright.streaming.triggers import start
from tickwright.workspace import cached

MAX_DELAY = dt.timedelta(minutes=10)

_BAR_KEYS = ["symbol", "ts"]
_BAR_SCHEMA = "symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume bigint"


def finalized_bars_table(folder: str) -> UpsertTable:
    """Return the table of bars no on-time message can change. A bar is only rewritten if a feed backlog corrects it."""
    return UpsertTable(
        f"{folder}/finished_bars", _BAR_SCHEMA, tuple(_BAR_KEYS), clusters=("ts",)
    )


def open_bars_table(folder: str) -> UpsertTable:
    """Return the table of recent bars that may still change."""
    return UpsertTable(f"{folder}/open_bars", _BAR_SCHEMA, tuple(_BAR_KEYS))


def start_quote_bars(
    messages: DataFrame,
    folder: str,
    max_delay: dt.timedelta = MAX_DELAY,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates both bar tables from messages arriving at most `max_delay` after their event time."""
    on_time_quotes = decode_quotes(messages).filter(
        col("received_at") <= col("ts") + max_delay
    )
    writer = on_time_quotes.writeStream.foreachBatch(
        lambda quotes, _: _process_batch(quotes, folder, max_delay)
    )
    return start(writer, f"{folder}/checkpoint", trigger_interval)


def read_quote_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Read all bars, both finalized and open."""
    open_bars = open_bars_table(folder).read(spark)
    return union_by_name(
        [
            finalized_bars_table(folder)
            .read(spark)
            .join(open_bars, _BAR_KEYS, "left_anti"),
            open_bars,
        ]
    )


def _process_batch(batch_df: DataFrame, folder: str, max_delay: dt.timedelta) -> None:
    """Rebuild the bars affected by the batch, then finalize all bars that are complete at its latest arrival time."""
    with cached(to_log_entries(batch_df)) as quotes:
        max_received_at = quotes.agg(F.max("received_at")).first()[0]
        if max_received_at is None:
            return
        quote_log_table(folder).append_new(quotes)
        rebuilt_bars = _rebuild_affected_bars(quotes, folder)
        unaffected_bars = (
            open_bars_table(folder)
            .read(batch_df.sparkSession)
            .join(rebuilt_bars, _BAR_KEYS, "left_anti")
        )
        is_finalized = col("ts") + (
            dt.timedelta(minutes=1) + max_delay
        ) <= time_literal(max_received_at)
        with cached(union_by_name([rebuilt_bars, unaffected_bars])) as bars:
            _upsert_finalized_bars(bars.filter(is_finalized), folder)
            open_bars_table(folder).upsert(
                bars.filter(~is_finalized), deletions=bars.filter(is_finalized)
            )


def _rebuild_affected_bars(quotes: DataFrame, folder: str) -> DataFrame:
    minute = window_start(col("ts"), "1m")
    return (
        quote_log_table(folder)
        .read_around(quotes)
        .withColumn("minute", minute)
        .groupBy("symbol", "minute")
        .agg(*ohlc("quote", build_sort_key(["ts", "seq"])), count("*").alias("volume"))
        .withColumnRenamed("minute", "ts")
        .join(
            quotes.select("symbol", minute.alias("ts")).distinct(),
            _BAR_KEYS,
            "left_semi",
        )
    )


def _upsert_finalized_bars(bars: DataFrame, folder: str) -> None:
    """Upsert only new or changed bars, so a replay or a redelivered message does not rewrite identical rows."""
    min_ts = bars.agg(F.min("ts")).first()[0]
    if min_ts is not None:
        existing_bars = filter_time_range(
            finalized_bars_table(folder).read(bars.sparkSession), min_ts
        )
        finalized_bars_table(folder).upsert(
            bars.join(existing_bars, bars.columns, "left_anti")
        )
