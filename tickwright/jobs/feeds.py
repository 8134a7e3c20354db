"""Load the analytics feeds into typed tables and track the outcome of every input line."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tickwright.reporting import log_problem_rows
from tickwright.sinks.append import AppendTable
from tickwright.sources.feeds import (
    classify_lines,
    normalize_feed_names,
    is_feed_file,
    scan_feed,
)
from tickwright.workspace import materialize, scratch_tables


def load_feeds(
    lines: DataFrame,
    folder: str,
    feeds: Iterable[str] | None = None,
    tickers: Iterable[str] | None = None,
) -> DataFrame:
    """Append to one Parquet table per feed (named in lowercase) and to `rejected_lines` in `folder`.

    The load is idempotent: only missing records are appended, so it can be rerun after a failure or as feeds grow.
    Returns record, blank and rejected line counts and the record timestamp range per ticker and feed.
    """
    feeds = normalize_feed_names(feeds)
    with scratch_tables(lines.sparkSession) as stage:
        # Stage the input so it is read only once. Sorting by feed lets each scan below skip the other feeds' data.
        staged = stage(
            classify_lines(
                lines.filter(is_feed_file(feeds, tickers))
            ).sortWithinPartitions("feed")
        )
        rejected = staged.filter(col("outcome") == "rejected").select(
            "file_path", "line_text"
        )
        for feed in feeds:
            records = scan_feed(staged.filter(col("feed") == feed), feed).drop(
                "line_id"
            )
            AppendTable(
                f"{folder}/{feed.lower()}", records.schema, ("ticker", "ts")
            ).append_lacking(records)
        AppendTable(
            f"{folder}/rejected_lines", rejected.schema, ("file_path",)
        ).append_lacking(rejected)
        log_problem_rows(rejected, "feed lines were rejected", "file_path")
        return materialize(_summarize_outcomes(staged))


def _summarize_outcomes(staged: DataFrame) -> DataFrame:
    return staged.groupBy("ticker", "feed").agg(
        count_if(col("outcome") == "record").alias("records"),
        count_if(col("outcome") == "blank").alias("blank_lines"),
        count_if(col("outcome") == "rejected").alias("rejected_lines"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
