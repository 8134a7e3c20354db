"""DuckDB SQL for the final results of `plans.live`."""

from tickwright.plans.common_sql import is_market_open_sql, json_number_sql
from tickwright.plans.defaults import FOLLOWED_PRODUCTS
from tickwright.plans.tick_files_sql import LOG_LINES
from tickwright.plans.ticks_sql import HOURLY_BARS

_LIVE_QUOTES = f"""(
    SELECT seq, received_at, document ->> '$.productName' AS symbol,
           epoch_ms(CAST(document ->> '$.timestamp' AS BIGINT)) AS ts, {json_number_sql("document", "$.quote")} AS quote
    FROM (SELECT DISTINCT seq, received_at, TRY_CAST(message AS JSON) AS document FROM quote_messages)
    WHERE json_type(document, '$.productName') = 'VARCHAR' AND quote IS NOT NULL
      AND regexp_full_match(json_extract(document, '$.timestamp'), '[0-9]{{13}}')
)"""

STREAM_QUOTES = f"SELECT * FROM {_LIVE_QUOTES} WHERE symbol IN (SELECT symbol FROM products WHERE status = 'ACTIVE')"

_PANEL_COLUMNS = ", ".join(
    f"""coalesce(last_value(CASE WHEN symbol = '{symbol}' THEN quote END IGNORE NULLS) OVER arrival,
        (SELECT first(quote ORDER BY received_at, seq) FROM followed WHERE symbol = '{symbol}')
    ) AS {symbol[:4].lower()}"""
    for symbol in FOLLOWED_PRODUCTS
)
STREAM_QUOTE_PANEL = f"""
WITH followed AS (SELECT * FROM {_LIVE_QUOTES} WHERE symbol IN {FOLLOWED_PRODUCTS})
SELECT seq, symbol, ts, {_PANEL_COLUMNS} FROM followed WINDOW arrival AS (ORDER BY received_at, seq)"""

_RECENCY_RANK = (
    "row_number() OVER (PARTITION BY symbol ORDER BY received_at DESC, seq DESC)"
)

STREAM_QUOTE_BOARD = f"SELECT symbol, seq, received_at, ts, quote FROM {_LIVE_QUOTES} QUALIFY {_RECENCY_RANK} = 1"

STREAM_RECENT_TICKS = f"""
SELECT symbol, list(quote ORDER BY received_at, seq) AS quotes, CAST(count(*) AS INT) AS ticks, min(quote) AS min_quote,
       max(quote) AS max_quote, last(seq ORDER BY received_at, seq) AS last_seq
FROM (SELECT * FROM {_LIVE_QUOTES} QUALIFY {_RECENCY_RANK} <= 100) GROUP BY 1"""

STREAM_QUOTE_BARS = f"""
SELECT symbol, date_trunc('minute', live.ts) AS ts, first(quote ORDER BY live.ts, seq) AS open, max(quote) AS high,
       min(quote) AS low, last(quote ORDER BY live.ts, seq) AS close, count(*) AS volume
FROM {_LIVE_QUOTES} AS live WHERE received_at <= live.ts + INTERVAL 10 MINUTE GROUP BY 1, 2"""

STREAM_TICK_BARS = HOURLY_BARS

STREAM_TICK_INGEST = f"""
SELECT symbol, hour_start, count(*) FILTER (is_valid AND side = 'BID') AS bid_ticks,
       count(*) FILTER (is_valid AND side = 'ASK') AS ask_ticks, count(*) FILTER (NOT is_valid) AS bad_lines,
       bid_ticks > 0 AND ask_ticks > 0 AS is_complete
FROM {LOG_LINES} WHERE {is_market_open_sql("hour_start")} GROUP BY 1, 2"""
