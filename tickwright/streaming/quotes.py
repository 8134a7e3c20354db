"""Live views of the quote feed: a log, a gap-filled panel, and the latest quote and recent ticks per symbol."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_union,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    hour,
    minute,
    reverse,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tickwright.operators import slices
from tickwright.operators.panel import column_names
from tickwright.operators.rows import Symbols, get_latest_records, top_n
from tickwright.sinks.append import AppendTable
from tickwright.sinks.upsert import UpsertTable
from tickwright.sources.messages import ARRIVAL_ORDER, QUOTE_SCHEMA, decode_quotes
from tickwright.streaming.triggers import start

DEFAULT_TICK_BUFFER_SIZE = 100


def quote_log_table(folder: str) -> AppendTable:
    """Return the quote log table, partitioned by event time to limit the scan when deduplicating a batch."""
    schema = f"{QUOTE_SCHEMA}, quote_minute int, quote_date date, quote_hour int"
    return AppendTable(
        f"{folder}/quotes",
        schema,
        ("seq",),
        ("quote_date", "quote_hour"),
        clusters=("quote_minute",),
    )


def to_log_entries(quotes: DataFrame) -> DataFrame:
    """Deduplicate a batch of decoded quotes and add the partition and clustering columns of `quote_log_table`."""
    time_columns = {
        "quote_minute": minute("ts"),
        "quote_date": col("ts").cast("date"),
        "quote_hour": hour("ts"),
    }
    return quotes.dropDuplicates().withColumns(time_columns)


def start_quote_log(
    messages: DataFrame,
    subscription: Symbols | None,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Stream the subscribed quotes to the log. Messages are deduplicated against the log, so the query is stateless."""

    def append_batch(quotes: DataFrame, _batch_id: int) -> None:
        quote_log_table(folder).append_new(to_log_entries(quotes))

    return start(
        decode_quotes(messages, subscription).writeStream.foreachBatch(append_batch),
        f"{folder}/checkpoint",
        trigger_interval,
    )


def read_quote_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quotes written by `start_quote_log`."""
    return (
        quote_log_table(folder)
        .read(spark)
        .drop("quote_minute", "quote_date", "quote_hour")
    )


def build_quote_panel(quotes: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """Return every symbol's latest quote as of each logged message, in arrival order, backfilling leading nulls.

    A symbol's first quote changes all earlier rows, so the panel is a view of the log rather than a separate stream.
    """
    quote_columns = {
        name: when(col("symbol") == symbol, col("quote"))
        for symbol, name in column_names(symbols).items()
    }
    sparse_panel = slices.slice_by_range(quotes, [], ARRIVAL_ORDER).withColumns(
        quote_columns
    )
    return slices.forward_and_backward_fill(
        sparse_panel, [], ARRIVAL_ORDER, list(quote_columns)
    ).select("seq", "symbol", "ts", *quote_columns)


def latest_quotes_table(folder: str) -> UpsertTable:
    """Return the table that holds the latest message for each symbol."""
    schema = "symbol string, seq bigint, received_at timestamp_ntz, ts timestamp_ntz, quote double"
    return UpsertTable(f"{folder}/board", schema, ("symbol",))


def start_latest_quotes(
    messages: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert each symbol's latest quote by arrival order, so a redelivered old message never overwrites a newer one."""
    latest_quotes = get_latest_records(
        decode_quotes(messages),
        ["symbol"],
        ARRIVAL_ORDER,
        ["seq", "received_at", "ts", "quote"],
    )
    writer = latest_quotes.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: latest_quotes_table(folder).upsert(batch_df)
    )
    return start(writer, f"{folder}/checkpoint", trigger_interval)


def start_recent_ticks(
    messages: DataFrame,
    folder: str,
    buffer_size: int = DEFAULT_TICK_BUFFER_SIZE,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Buffer the last `buffer_size` messages per symbol, applying that limit to each batch before `collect_list`."""
    buffer_table = _tick_buffer_table(folder)

    def merge_batch(quotes: DataFrame, _batch_id: int) -> None:
        recent_quotes = top_n(
            quotes.dropDuplicates(),
            ["symbol"],
            [desc(name) for name in ARRIVAL_ORDER],
            buffer_size,
            "age",
        )
        incoming_df = recent_quotes.groupBy("symbol").agg(
            collect_list(struct(*ARRIVAL_ORDER, "quote")).alias("arrived")
        )
        merged_buffer = coalesce(array_union("newest_first", "arrived"), "arrived")
        joined_df = incoming_df.join(
            buffer_table.read(quotes.sparkSession), "symbol", "left"
        )
        trimmed_buffer = F.slice(sort_array(merged_buffer, asc=False), 1, buffer_size)
        buffer_table.upsert(
            joined_df.select("symbol", trimmed_buffer.alias("newest_first"))
        )

    return start(
        decode_quotes(messages).writeStream.foreachBatch(merge_batch),
        f"{folder}/checkpoint",
        trigger_interval,
    )


def read_recent_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Read each symbol's buffered quotes, oldest first, with their count, min, max and latest sequence number."""
    quotes = col("newest_first.quote")
    return (
        _tick_buffer_table(folder)
        .read(spark)
        .select(
            "symbol",
            reverse(quotes).alias("quotes"),
            size(quotes).alias("ticks"),
            array_min(quotes).alias("min_quote"),
            array_max(quotes).alias("max_quote"),
            get("newest_first.seq", 0).alias("last_seq"),
        )
    )


def _tick_buffer_table(folder: str) -> UpsertTable:
    schema = "symbol string, newest_first array<struct<received_at: timestamp_ntz, seq: bigint, quote: double>>"
    return UpsertTable(f"{folder}/recent_ticks", schema, ("symbol",))
