"""Schemas and readers for the Parquet tables stored at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tickwright.workspace import escape_glob

# Product score columns, in the order the provider sends them.
SCORE_COLUMNS = (
    "dp",
    "ex",
    "mc",
    "rs",
    "ra",
    "os",
    "cs",
    "rp",
    "rm",
    "dc",
    "la",
    "pf",
    "cp",
    "ds",
)

LINES_SCHEMA = "line_id bigint, file_path string, line_text string"

SCHEMAS = {
    "fx_ticks": """seq bigint, symbol string, side string, ts timestamp_ntz, price double, size double,
        fetched_at timestamp_ntz""",
    "fx_instruments": "symbol string, digits int, watchlists array<string>",
    "tick_lines": LINES_SCHEMA,
    "feed_lines": LINES_SCHEMA,
    "products": """symbol string, status string, migration_ms bigint, validation_ms bigint, investors bigint,
        trades bigint, trader_equity double, current_investment_usd double, divergence double, value_at_risk double""",
    "daily_quotes": "seq bigint, symbol string, quote_date date, quote double",
    "product_scores": f"""seq bigint, symbol string, eod_ts timestamp_ntz,
        {", ".join(f"{name} double" for name in SCORE_COLUMNS)}, fcal_ts timestamp_ntz, lcal_ts timestamp_ntz""",
    "screen_rules": "screen string, metric string, min_value double, max_value double, metric_period string",
    "market_volatility": "vol_date date, vol_portfolio double",
    "api_payloads": """payload_id bigint, logged_at timestamp_ntz, endpoint string, symbol string, resolution string,
        account_id bigint, order_id bigint, body string""",
    "quote_messages": "seq bigint, received_at timestamp_ntz, message string",
    "account_records": """seq bigint, account_id bigint, kind string, record_id bigint, symbol string, status string,
        amount decimal(18,2)""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table stored as a single Parquet file or a folder of Parquet files."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{escape_glob(str(data_dir))}/{name}.parquet"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream that picks up new files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a path to a single file but accepts a glob that matches one.
    return reader.parquet(f"{escape_glob(str(data_dir))}/{{{name}}}.parquet")
