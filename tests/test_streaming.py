"""Test that streams match batch results across micro-batch boundaries and restarts. Messages are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.builders import parse_timestamp, make_ticks, write_files
from tests.compare import assert_matches_sql, assert_rows, count_listed_files
from tickwright.operators.rows import create_local_dataframe
from tickwright.plans import files, live, live_sql
from tickwright.sources.tables import SCHEMAS, read_table, stream_table
from tickwright.streaming import quote_bars, quotes, tick_bars

STREAMED_TABLES = {
    "stream_quotes": "quote_messages",
    "stream_quote_panel": "quote_messages",
    "stream_quote_board": "quote_messages",
    "stream_recent_ticks": "quote_messages",
    "stream_quote_bars": "quote_messages",
    "stream_tick_bars": "fx_ticks",
    "stream_tick_ingest": "tick_lines",
}


def inject_failure_after_write(monkeypatch, table_class, method_name):
    """Patch a write method to raise after it succeeds, simulating a crash before the batch is checkpointed."""
    original_write = getattr(table_class, method_name)

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise InterruptedError

    monkeypatch.setattr(table_class, method_name, write_then_fail)


def test_single_run_processes_files_in_multiple_micro_batches(spark, odd_dir, tmp_path):
    read_table(spark, odd_dir, "quote_messages").repartition(3).write.parquet(
        f"{tmp_path}/quote_messages.parquet"
    )
    messages = stream_table(spark, str(tmp_path), "quote_messages", files_per_batch=1)
    job_dir = f"{tmp_path}/job"
    query = quotes.start_latest_quotes(messages, job_dir)
    query.awaitTermination()
    assert query.lastProgress.batchId == 2
    assert_matches_sql(
        quotes.latest_quotes_table(job_dir).read(spark),
        live_sql.STREAM_QUOTE_BOARD,
        odd_dir,
    )


def test_finalized_quote_bar_is_written_exactly_once(spark, tmp_path):
    def make_message(seq, time):
        epoch_ms = int(
            (parse_timestamp(time) - parse_timestamp("1970-01-01")).total_seconds()
            * 1_000
        )
        return (
            seq,
            parse_timestamp(time),
            json.dumps({"productName": "A", "quote": seq, "timestamp": epoch_ms}),
        )

    first_message = make_message(1, "10:00:30")
    job_dir = str(tmp_path / "job")
    for batch in (
        [first_message, make_message(2, "10:10:59")],
        [make_message(3, "10:11:00")],
        [first_message, make_message(4, "10:21:00")],
    ):
        messages = create_local_dataframe(spark, SCHEMAS["quote_messages"], batch)
        messages.write.parquet(f"{tmp_path}/quote_messages.parquet", "append")
        bars = live.stream_quote_bars(spark, str(tmp_path), job_dir)
    assert bars.count() == 4
    finalized_bars = spark.read.parquet(
        f"{quote_bars.finalized_bars_table(job_dir).folder}/*"
    )
    assert_rows(
        finalized_bars.select("ts", "volume"),
        [(parse_timestamp("10:00"), 1), (parse_timestamp("10:10"), 1)],
    )


def test_late_tick_rewrites_only_its_hour_and_hours_forward_filled_from_it(
    spark, tmp_path
):
    on_time_ticks = [
        ("01:00", "ASK", 2.0),
        ("04:00", "ASK", 2.0),
        *[(f"0{hour}:00", "BID", 1.0) for hour in range(1, 6)],
    ]
    ticks = make_ticks(spark, [*on_time_ticks, ("02:30", "ASK", 4.0)])
    job_dir = str(tmp_path / "job")
    for batch_filter in (
        col("seq") < len(on_time_ticks),
        col("seq") == len(on_time_ticks),
    ):
        ticks.filter(batch_filter).write.parquet(
            f"{tmp_path}/fx_ticks.parquet", "append"
        )
        tick_bars.start_tick_bars(
            stream_table(spark, str(tmp_path), "fx_ticks"), None, job_dir
        ).awaitTermination()
    closes = tick_bars.read_tick_bars(spark, job_dir).select(
        F.hour("ts").alias("hour"), "close"
    )
    assert_rows(closes, [(1, 1.5), (2, 2.5), (3, 2.5), (4, 1.5), (5, 1.5)])
    rewritten = spark.read.parquet(
        f"{tick_bars.hourly_state_table(job_dir).folder}/*-changes"
    )
    assert_rows(
        rewritten.select("ts"),
        [
            (parse_timestamp("02:00"),),
            (parse_timestamp("03:00"),),
            (parse_timestamp("04:00"),),
        ],
    )


def test_tick_micro_batch_reads_only_required_history(spark, tmp_path):
    history = [
        ("2021-05-28 00:00", "ASK", 3.0),
        *[(f"2021-05-28 {hour:02d}:30", "BID", 1.0) for hour in range(24)],
    ]
    ticks = make_ticks(spark, [*history, ("2021-05-31 09:00", "BID", 2.0)])
    job_dir = str(tmp_path / "job")
    for batch_filter in (col("seq") < len(history), col("seq") == len(history)):
        ticks.filter(batch_filter).coalesce(1).write.parquet(
            f"{tmp_path}/fx_ticks.parquet", "append"
        )
        files_listed_before = count_listed_files(spark)
        tick_bars.start_tick_bars(
            stream_table(spark, str(tmp_path), "fx_ticks"), None, job_dir
        ).awaitTermination()
    assert count_listed_files(spark) - files_listed_before < len(history)
    assert_rows(
        tick_bars.read_tick_bars(spark, job_dir).filter("day(ts) = 31").select("close"),
        [(2.5,)],
    )


def test_gzip_logs_are_ingested_incrementally(spark, tmp_path):
    tick = "1622505600000,1.5,100"
    job_dir = str(tmp_path / "job")
    for side, expected_status in (("BID", (2, 0, 1, False)), ("ASK", (2, 2, 2, True))):
        raw_dir = write_files(
            tmp_path / "raw", {f"X/X_{side}_2021-06-01_00.log.gz": [tick, "", tick]}
        )
        assert_rows(
            files.follow_tick_files(spark, raw_dir, job_dir),
            [("X", parse_timestamp("00:00"), *expected_status)],
        )
    stored = spark.read.parquet(f"{job_dir}/ticks").select("symbol", "side", "line_id")
    assert_rows(
        stored, [("X", "ASK", 0), ("X", "ASK", 2), ("X", "BID", 0), ("X", "BID", 2)]
    )
