"""Ingest tick logs as they arrive, and track which hours have both bid and ask ticks for each symbol."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from tickwright.operators.rows import union_by_name, filter_time_range
from tickwright.sinks.append import AppendTable
from tickwright.sinks.upsert import UpsertTable
from tickwright.sources.lines import with_line_ids
from tickwright.sources.ticks import (
    FILE_KEYS,
    FILE_SCHEMA,
    TICK_FIELDS,
    file_hour_start,
    filter_trading_hour_logs,
    parse_ticks,
)
from tickwright.streaming.triggers import start
from tickwright.workspace import scratch_tables

_HOUR_KEYS = ("symbol", "hour_start")
_COUNT_COLUMNS = ("bid_ticks", "ask_ticks", "bad_lines")


def start_tick_ingest(
    lines: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append to `<folder>/ticks`, partitioned by symbol and date, and update hourly counts. The query is stateless."""
    schema = (
        f"{FILE_SCHEMA}, line_id bigint, ts timestamp_ntz, price double, size double"
    )
    tick_table = AppendTable(
        f"{folder}/ticks",
        schema,
        (*FILE_KEYS, "line_id"),
        ("symbol", "file_date"),
        ("file_hour",),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_tables(batch_df.sparkSession) as materialize:
            parsed_df = parse_ticks(filter_trading_hour_logs(with_line_ids(batch_df)))
            parsed_df = materialize(
                parsed_df.select(*FILE_KEYS, "line_id", *TICK_FIELDS, "is_valid")
            )
            tick_table.append_new(parsed_df.filter("is_valid").drop("is_valid"))
            _upsert_hourly_counts(parsed_df, batch_id, _hourly_counts_table(folder))

    return start(
        lines.writeStream.foreachBatch(write_batch),
        f"{folder}/checkpoint",
        trigger_interval,
    )


def read_hour_status(spark: SparkSession, folder: str) -> DataFrame:
    """Read bid, ask and invalid line counts per symbol and logged trading hour, and whether both sides have ticks."""
    is_complete = (col("bid_ticks") > 0) & (col("ask_ticks") > 0)
    return (
        _hourly_counts_table(folder)
        .read(spark)
        .select(*_HOUR_KEYS, *_COUNT_COLUMNS, is_complete.alias("is_complete"))
    )


def _hourly_counts_table(folder: str) -> UpsertTable:
    bigint_fields = ", ".join(
        f"{name} bigint" for name in (*_COUNT_COLUMNS, "batch_id")
    )
    schema = f"symbol string, hour_start timestamp_ntz, {bigint_fields}"
    return UpsertTable(f"{folder}/hours", schema, _HOUR_KEYS, clusters=("hour_start",))


def _upsert_hourly_counts(
    parsed_df: DataFrame, batch_id: int, table: UpsertTable
) -> None:
    """Add the batch's counts to the hourly totals. Each hour records its last batch ID, so replays are idempotent."""
    min_hour = parsed_df.agg(F.min(file_hour_start())).first()[0]
    if min_hour is None:
        return
    is_valid, side = col("is_valid"), col("side")
    conditions = (is_valid & (side == "BID"), is_valid & (side == "ASK"), ~is_valid)
    count_aggs = [
        count_if(condition).alias(name)
        for name, condition in zip(_COUNT_COLUMNS, conditions)
    ]
    batch_counts = parsed_df.groupBy(
        "symbol", file_hour_start().alias("hour_start")
    ).agg(*count_aggs)
    existing_counts = filter_time_range(
        table.read(parsed_df.sparkSession), min_hour, column="hour_start"
    )
    totals = (
        union_by_name(
            [
                batch_counts,
                existing_counts.join(batch_counts, list(_HOUR_KEYS), "left_semi"),
            ]
        )
        .groupBy(*_HOUR_KEYS)
        .agg(
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
            F.max("batch_id").alias("batch_id"),
        )
    )
    pending_updates = totals.filter(~col("batch_id").eqNullSafe(batch_id))
    table.upsert(pending_updates.withColumn("batch_id", lit(batch_id).cast("long")))
