"""DuckDB SQL equivalents of the queries in `plans.ticks`."""

from tickwright.plans.common_sql import is_market_open_sql

MAJORS_FILTER = "symbol IN (SELECT symbol FROM fx_instruments WHERE list_contains(watchlists, 'majors'))"
OHLC_AGGREGATES = "arg_min(mid, ts) AS open, max(mid) AS high, min(mid) AS low, arg_max(mid, ts) AS close"
BAR_AGGREGATES = f"{OHLC_AGGREGATES}, avg(spread) AS spread, count(*) AS volume"


def book_sql(ticks: str = "fx_ticks") -> str:
    """Return SQL for a tick table's two-sided book, with mid, spread and the time since the previous row."""
    forward_filled_columns = ", ".join(
        f"last_value(max({field}) FILTER (side = '{side.upper()}' AND isfinite({field})) IGNORE NULLS)"
        f" OVER (PARTITION BY symbol ORDER BY ts) AS {side}_{field}"
        for side in ("ask", "bid")
        for field in ("price", "size")
    )
    return f"""(
    WITH winners AS (
        SELECT * FROM {ticks} WHERE side IN ('BID', 'ASK')
        QUALIFY row_number() OVER (PARTITION BY symbol, side, ts ORDER BY seq DESC) = 1
    ),
    carried AS (SELECT symbol, ts, {forward_filled_columns} FROM winners GROUP BY symbol, ts)
    SELECT carried.*,
           pow(10, coalesce(digits, 5)) AS scale, round_even((ask_price + bid_price) / 2 * scale, 0) / scale AS mid,
           abs(ask_price - bid_price) AS spread,
           (epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY symbol ORDER BY ts)) / 1000 AS gap_ms
    FROM carried LEFT JOIN fx_instruments USING (symbol)
    WHERE ask_price IS NOT NULL AND ask_size IS NOT NULL AND bid_price IS NOT NULL AND bid_size IS NOT NULL
)"""


def resample_bars_sql(
    book: str,
    sizes: dict[str, str],
    aggregates: str = BAR_AGGREGATES,
    origin: str = "2000-01-03",
) -> str:
    """Return SQL that resamples a book into bars for each labelled interval."""
    return " UNION ALL ".join(
        f"""SELECT symbol, '{label}' AS bar_size, time_bucket(INTERVAL {interval}, ts, TIMESTAMP '{origin}') AS ts,
            {aggregates} FROM {book} GROUP BY 1, 2, 3"""
        for label, interval in sizes.items()
    )


def minute_and_hour_bars_sql(ticks: str) -> str:
    """Return SQL that builds minute and hour bars from a tick table."""
    return f"WITH book AS {book_sql(ticks)} {resample_bars_sql('book', {'1m': '1 MINUTE', '1h': '1 HOUR'})}"


TICKS_TO_BARS = minute_and_hour_bars_sql(
    f"(SELECT * FROM fx_ticks WHERE {MAJORS_FILTER})"
)

TICKS_TO_VOLATILITY = f"""
WITH moves AS (
    SELECT symbol, CAST(ts + INTERVAL 2 HOUR AS DATE) AS vol_date,
           ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY ts)) AS move
    FROM ({TICKS_TO_BARS}) WHERE bar_size = '1m' AND isfinite(close) AND close > 0
)
SELECT *, avg(volatility) OVER (PARTITION BY vol_date) AS vol_portfolio
FROM (SELECT symbol, vol_date, count(*) AS return_count, sqrt(sum(move * move)) AS volatility
      FROM moves WHERE move IS NOT NULL GROUP BY 1, 2)"""

APPEND_BARS = f"""
WITH first_run AS (
    {minute_and_hour_bars_sql(f"(SELECT * FROM fx_ticks WHERE {MAJORS_FILTER} AND fetched_at < TIMESTAMP '2021-06-10 12:00:00')")}
),
second_run AS ({TICKS_TO_BARS})
SELECT *, 1 AS run_no FROM first_run
UNION ALL SELECT *, 2 FROM second_run ANTI JOIN first_run USING (symbol, bar_size, ts)"""

MERGE_BID_ASK = (
    f"SELECT symbol, ts, ask_price, ask_size, bid_price, bid_size FROM {book_sql()}"
)

BOOK_TIME_RANGE = f"""
SELECT symbol, ts, ask_price, bid_price, mid, spread FROM {book_sql()}
WHERE ts >= TIMESTAMP '2021-06-01' AND ts < TIMESTAMP '2021-06-15'"""

OHLC_BARS = f"SELECT * EXCLUDE (bar_size) FROM ({resample_bars_sql(book_sql(), {'5m': '5 MINUTE'})})"

_INTRADAY_SIZES = {
    "10s": "10 SECOND",
    "5m": "5 MINUTE",
    "15m": "15 MINUTE",
    "4h": "4 HOUR",
}
INTRADAY_BARS = f"WITH book AS {book_sql()} {resample_bars_sql('book', _INTRADAY_SIZES, f'{OHLC_AGGREGATES}, count(*) AS volume')}"

SESSION_BARS = f"WITH book AS {book_sql()} {resample_bars_sql('book', {'D': '1 DAY', 'W': '7 DAY'}, BAR_AGGREGATES, '2000-01-02 22:00:00')}"

BUSINESS_DAY_BARS = f"""
WITH sessions AS (SELECT *, CAST(ts + INTERVAL 2 HOUR AS DATE) AS session_date FROM {book_sql()}),
business_days AS (
    SELECT calendar, session_date, max(session_date - CAST(back AS INT)) AS business_date
    FROM (SELECT DISTINCT session_date FROM sessions), range(7) AS days(back), (VALUES ('B'), ('C')) AS c(calendar)
    WHERE isodow(session_date - CAST(back AS INT)) <= 5
      AND (calendar = 'B' OR session_date - CAST(back AS INT) <> DATE '2021-05-31')
    GROUP BY ALL
)
SELECT symbol, calendar, business_date, {BAR_AGGREGATES} FROM sessions JOIN business_days USING (session_date) GROUP BY 1, 2, 3"""

_FILLED_PRICES = ", ".join(
    f"CASE WHEN fill_mode = 'fill' THEN last_value({name} IGNORE NULLS) OVER so_far ELSE {name} END AS {name}"
    for name in ("open", "high", "low", "close", "spread")
)
HOURLY_BARS = f"SELECT symbol, date_trunc('hour', ts) AS ts, {BAR_AGGREGATES} FROM {book_sql()} GROUP BY 1, 2"
FILL_EMPTY_BARS = f"""
WITH bars AS ({HOURLY_BARS}),
grid AS (SELECT symbol, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM bars GROUP BY symbol)
SELECT symbol, fill_mode, ts, {_FILLED_PRICES}, coalesce(bars.volume, 0) AS volume
FROM grid LEFT JOIN bars USING (symbol, ts), (VALUES ('keep'), ('fill'), ('drop')) AS modes(fill_mode)
WHERE fill_mode <> 'drop' OR bars.volume > 0
WINDOW so_far AS (PARTITION BY symbol, fill_mode ORDER BY ts)"""

TICK_GAPS = f"SELECT symbol, ts, gap_ms FROM {book_sql()}"

TICK_INTEGRITY_AUDIT = f"""
WITH gap_rows AS (SELECT * FROM ({TICK_GAPS}) WHERE gap_ms IS NOT NULL),
modes AS (
    SELECT symbol, gap_ms AS mode_ms, count(*) AS mode_count FROM gap_rows GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY count(*) DESC, gap_ms) = 1
)
SELECT * FROM (
    SELECT symbol, count(*) AS gaps, avg(gap_ms) AS mean_ms, stddev_samp(gap_ms) AS std_ms, min(gap_ms) AS min_ms,
           quantile_cont(gap_ms, 0.25) AS p25_ms, quantile_cont(gap_ms, 0.5) AS p50_ms,
           quantile_cont(gap_ms, 0.75) AS p75_ms, max(gap_ms) AS max_ms
    FROM gap_rows GROUP BY symbol
) JOIN modes USING (symbol)"""

HOURLY_SPREAD = f"""
SELECT symbol, CAST(hour(ts) AS INT) AS hour_of_day, avg(spread) AS mean_spread, count(*) AS book_rows
FROM {book_sql()} GROUP BY 1, 2"""

MISSING_TICK_HOURS = f"""
WITH expected AS (
    SELECT symbol, hour_start
    FROM fx_instruments, range(TIMESTAMP '2021-05-21', TIMESTAMP '2021-06-22', INTERVAL 1 HOUR) AS hours(hour_start)
    WHERE {is_market_open_sql("hour_start")}
)
SELECT symbol, hour_start, count(*) FILTER (side = 'BID') > 0 AS has_bid, count(*) FILTER (side = 'ASK') > 0 AS has_ask
FROM expected LEFT JOIN (SELECT *, date_trunc('hour', ts) AS hour_start FROM fx_ticks) USING (symbol, hour_start)
GROUP BY 1, 2 HAVING NOT (has_bid AND has_ask)"""

MISSING_TICK_FILES = f"""
SELECT symbol, side, hour_start,
       symbol || '/' || symbol || '_' || side || strftime(hour_start, '_%Y-%m-%d_%H.log.gz') AS file_path
FROM ({MISSING_TICK_HOURS}), (VALUES ('BID'), ('ASK')) AS sides(side)
WHERE NOT CASE side WHEN 'BID' THEN has_bid ELSE has_ask END"""

FX_TRADING_HOURS = f"""
SELECT seq, symbol, side, ts, CASE WHEN NOT isnan(price) THEN price END AS price,
       CASE WHEN NOT isnan(size) THEN size END AS size
FROM fx_ticks WHERE {is_market_open_sql("ts")}"""
