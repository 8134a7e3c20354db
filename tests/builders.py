"""Builders for small test inputs. All values are synthetic."""

import datetime as dt
import gzip
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tickwright.operators.rows import create_local_dataframe
from tickwright.sources.tables import LINES_SCHEMA, SCHEMAS

FIRST_MONDAY = dt.date(2021, 1, 4)


def parse_timestamp(text: str) -> dt.datetime:
    """Parse an ISO timestamp. If only a time is given, the date defaults to Tuesday 2021-06-01."""
    return dt.datetime.fromisoformat(text if "-" in text else f"2021-06-01 {text}")


def weekday(offset: int) -> dt.date:
    """Return the date `offset` weekdays after `FIRST_MONDAY`."""
    return FIRST_MONDAY + dt.timedelta(weeks=offset // 5, days=offset % 5)


def make_ticks(
    spark: SparkSession, rows: Sequence[tuple], symbol: str = "EURUSD"
) -> DataFrame:
    """Build ticks of size 1 from (time, side, price) tuples given in load order."""
    full_rows = [
        (seq, symbol, side, parse_timestamp(time), price, 1.0, parse_timestamp(time))
        for seq, (time, side, price) in enumerate(rows)
    ]
    return create_local_dataframe(spark, SCHEMAS["fx_ticks"], full_rows)


def make_payloads(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build API payloads for product A and order 1 from (payload_id, time, endpoint, body) tuples."""
    full_rows = [
        (payload_id, parse_timestamp(time), endpoint, "A", None, 1, 1, body)
        for payload_id, time, endpoint, body in rows
    ]
    return create_local_dataframe(spark, SCHEMAS["api_payloads"], full_rows)


def make_quotes(
    spark: SparkSession, series: Mapping[str, Sequence[float | None]]
) -> DataFrame:
    """Build quotes on consecutive weekdays. None marks a day without a quote."""
    rows = [
        (symbol, weekday(offset), float(quote))
        for symbol, quotes in series.items()
        for offset, quote in enumerate(quotes)
        if quote is not None
    ]
    return create_local_dataframe(
        spark, "symbol string, quote_date date, quote double", rows
    )


def make_lines(
    spark: SparkSession, files: Mapping[str, Sequence[str | None]]
) -> DataFrame:
    """Build a DataFrame with one row per line from a mapping of file paths to lines."""
    rows = [(path, line) for path, lines in files.items() for line in lines]
    return create_local_dataframe(
        spark, LINES_SCHEMA, [(line_id, *row) for line_id, row in enumerate(rows)]
    )


def write_files(root: Path, files: Mapping[str, Sequence[str]]) -> str:
    """Write text files under `root`, gzipping those whose name ends in `.gz`."""
    for name, lines in files.items():
        content = "".join(f"{line}\n" for line in lines).encode()
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    return str(root)


def random_walk(length: int, seed: int) -> list[float]:
    """Generate a geometric random walk of quotes starting near 100, rounded to two decimals."""
    return (
        (100 * np.exp(np.random.default_rng(seed).normal(0, 0.01, length).cumsum()))
        .round(2)
        .tolist()
    )
