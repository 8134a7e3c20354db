"""DuckDB SQL equivalents of the queries in `plans.indicators`."""

from tickwright.plans.common_sql import QUOTES
from tickwright.plans.portfolios_sql import PORTFOLIO_CURVE
from tickwright.plans.ticks_sql import TICKS_TO_BARS

_NUMBERED_QUOTES = f"""{QUOTES},
numbered AS (
    SELECT *, row_number() OVER w AS i, ln(quote) AS x, ln(quote) / lag(ln(quote)) OVER w - 1 AS step,
           quote / lag(quote) OVER w - 1 AS simple_return
    FROM quotes WINDOW w AS (PARTITION BY symbol ORDER BY quote_date)
)"""

_REGIME = "CASE WHEN hurst > 0.7 THEN 1 WHEN hurst < 0.3 THEN -1 ELSE 0 END AS regime"
_SLOPE = "CASE WHEN count(mean_ratio) >= 2 THEN regr_slope(ln(mean_ratio), ln(m)) END AS hurst"
_MEAN_RATIO = (
    "avg(r / s) FILTER (isfinite(r) AND r > 0 AND isfinite(s) AND s > 0) AS mean_ratio"
)


def _trailing_window_sql(num_rows: int, window: str = "w") -> str:
    return f"OVER ({window} ROWS {num_rows - 1} PRECEDING)"


def _ema_sql(column: str, period: int, alpha: str) -> str:
    """Build SQL for an exponential moving average over window `w`, recomputed from the start for every row."""
    history = f"list({column}) FILTER ({column} IS NOT NULL) OVER w"
    return f"""
    CASE WHEN count({column}) OVER w >= {period} THEN list_reduce(
        [list_avg(({history})[:{period}])] || ({history})[{period + 1}:], lambda level, v: level + {alpha} * (v - level)
    ) END"""


_RSI_14 = f"""100 * {_ema_sql("gain", 14, "1 / 14")}
    / nullif({_ema_sql("gain", 14, "1 / 14")} + {_ema_sql("loss", 14, "1 / 14")}, 0) AS rsi_14"""
_GAIN_AND_LOSS = "close - lag(close) OVER w AS move, (abs(move) + move) / 2 AS gain, (abs(move) - move) / 2 AS loss"

_ROLLING_CHUNKS = " UNION ALL ".join(
    f"""SELECT symbol, i AS last_i, {m} AS m, max(x) {_trailing_window_sql(m)} / min(x) {_trailing_window_sql(m)} - 1 AS r,
        stddev_samp(CASE WHEN isfinite(step) THEN step END) {_trailing_window_sql(m - 1)} AS s
    FROM numbered WINDOW w AS (PARTITION BY symbol ORDER BY i)"""
    for m in (10, 17, 31, 56, 100)
)

REGIME_REPORT = f"""
WITH {_NUMBERED_QUOTES},
sizes AS (
    SELECT symbol, last_i + 102 - j * m AS i, m, {_MEAN_RATIO}
    FROM ({_ROLLING_CHUNKS}) JOIN range(1, 11) AS chunks(j) ON j * m <= 100 GROUP BY 1, 2, 3
),
exponents AS (SELECT symbol, i, {_SLOPE} FROM sizes WHERE i > 101 GROUP BY 1, 2)
SELECT symbol, quote_date, quote, hurst, {_REGIME},
       CASE WHEN i > 21 THEN stddev_samp(simple_return) {_trailing_window_sql(21)} END AS volatility
FROM numbered LEFT JOIN exponents USING (symbol, i) WINDOW w AS (PARTITION BY symbol ORDER BY i)"""

ROLLING_VOLATILITY = (
    f"SELECT symbol, quote_date, quote, volatility FROM ({REGIME_REPORT})"
)

HURST_FULL_HISTORY = f"""
WITH {_NUMBERED_QUOTES},
lengths AS (SELECT symbol, count(*) AS n FROM numbered GROUP BY 1 HAVING n >= 100),
ladder AS (
    SELECT symbol, n, CAST(floor(pow(10, k / 4)) AS BIGINT) AS m FROM lengths, range(4, 29) AS powers(k) WHERE m < n - 1
    UNION ALL SELECT symbol, n, n FROM lengths
),
chunks AS (
    SELECT symbol, n, m, max(x) / min(x) - 1 AS r, stddev_samp(step) FILTER ((i - 1) % m > 0 AND isfinite(step)) AS s
    FROM numbered JOIN ladder USING (symbol) GROUP BY symbol, n, m, (i - 1) // m HAVING count(*) = m
),
sizes AS (SELECT symbol, n, m, {_MEAN_RATIO} FROM chunks GROUP BY 1, 2, 3)
SELECT symbol, n AS quotes, {_SLOPE}, {_REGIME} FROM sizes GROUP BY 1, 2"""

WINDOW_INDICATORS = f"""
WITH {_NUMBERED_QUOTES},
windows AS (
    SELECT *, CASE WHEN i >= 20 THEN list(quote) {_trailing_window_sql(20)} END AS recent, lag(quote, 10) OVER w AS earlier
    FROM numbered WINDOW w AS (PARTITION BY symbol ORDER BY i)
)
SELECT symbol, quote_date, list_avg(recent) AS sma_20,
       list_sum(list_transform(recent, lambda value, weight: value * weight)) / 210 AS wma_20,
       sma_20 + 2 * list_stddev_pop(recent) AS band_upper, sma_20 - 2 * list_stddev_pop(recent) AS band_lower,
       quote - earlier AS momentum_10, 100 * (quote / earlier - 1) AS roc_10
FROM windows"""

RECURSIVE_INDICATORS = f"""
WITH {QUOTES},
steps AS (
    SELECT *, {_GAIN_AND_LOSS}, {_ema_sql("close", 12, "2 / 13")} - {_ema_sql("close", 26, "2 / 27")} AS macd
    FROM (SELECT *, quote AS close FROM quotes) WINDOW w AS (PARTITION BY symbol ORDER BY quote_date)
)
SELECT symbol, quote_date, {_ema_sql("close", 20, "2 / 21")} AS ema_20, macd,
       {_ema_sql("macd", 9, "2 / 10")} AS macd_signal, {_RSI_14}
FROM steps WINDOW w AS (PARTITION BY symbol ORDER BY quote_date)"""

BASKET_INDICATOR_CHAIN = f"""
SELECT account_id, quote_date, close, CASE WHEN row_number() OVER w >= 50 THEN avg(close) {_trailing_window_sql(50)} END AS sma_50,
       {_ema_sql("close", 20, "2 / 21")} AS ema_20, close - lag(close, 5) OVER w AS mom_5
FROM (SELECT *, cumulative_return AS close FROM ({PORTFOLIO_CURVE}) WHERE close IS NOT NULL)
WINDOW w AS (PARTITION BY account_id ORDER BY quote_date)"""

MINUTE_BAR_INDICATORS = f"""
WITH steps AS (
    SELECT symbol, ts, close, {_GAIN_AND_LOSS} FROM ({TICKS_TO_BARS}) WHERE bar_size = '1m'
    WINDOW w AS (PARTITION BY symbol ORDER BY ts)
)
SELECT symbol, ts, close, CASE WHEN row_number() OVER w >= 20 THEN avg(close) {_trailing_window_sql(20)} END AS sma_20,
       {_ema_sql("close", 20, "2 / 21")} AS ema_20, {_RSI_14}
FROM steps WINDOW w AS (PARTITION BY symbol ORDER BY ts)"""
