"""DuckDB SQL equivalents of the queries in `plans.backtests`."""

from tickwright.plans.common_sql import QUOTES, WEEKDAY_QUOTES, pearson_sql

_SWEEP_SIZES = "range(10, 101, 5)"
_TIMEFRAMES = "(VALUES ('D'), ('W'), ('M')) AS timeframes(timeframe)"
_RUNS = f"(SELECT timeframe, CAST(unnest({_SWEEP_SIZES}) AS INT) AS top_n FROM {_TIMEFRAMES})"


def _period_end_sql(day: str) -> str:
    friday = f"{day} + CAST((12 - isodow({day})) % 7 AS INT)"
    return f"CASE timeframe WHEN 'D' THEN {day} WHEN 'W' THEN {friday} ELSE last_day({day}) END"


def _signals_sql(
    lookback: int = 1, start: str = "0001-01-01", universe: str = "true"
) -> str:
    """Build the CTEs `periods`, `signals` (one row per symbol and period) and `risers` (positive signals, ranked)."""
    return f"""{WEEKDAY_QUOTES},
used AS (SELECT * FROM weekday_quotes WHERE quote_date >= DATE '{start}'),
all_days AS (
    SELECT CAST(unnest(generate_series(min(quote_date), max(quote_date), INTERVAL 1 DAY)) AS DATE) AS d FROM used
),
periods AS (
    SELECT DISTINCT timeframe, {_period_end_sql("d")} AS period_end FROM all_days, {_TIMEFRAMES}
    WHERE timeframe <> 'D' OR d IN (SELECT quote_date FROM used)
),
closes AS (
    SELECT symbol, timeframe, {_period_end_sql("quote_date")} AS period_end, arg_max(quote, quote_date) AS quote
    FROM used, {_TIMEFRAMES} GROUP BY 1, 2, 3
),
signals AS (
    SELECT symbol, timeframe, period_end, lag(quote) OVER w / lag(quote, {1 + lookback}) OVER w AS ratio,
           ln(lead(quote) OVER w / quote) AS future_return
    FROM periods CROSS JOIN (SELECT DISTINCT symbol FROM used WHERE {universe})
    LEFT JOIN closes USING (symbol, timeframe, period_end)
    WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY period_end)
),
risers AS (
    SELECT *,
           CAST(row_number() OVER (PARTITION BY timeframe, period_end ORDER BY ratio DESC, symbol) AS INT) AS pick_rank,
           count(*) OVER (PARTITION BY timeframe, period_end) AS rising
    FROM signals WHERE ratio > 1
)"""


def _backtest_sql(
    sizes: str, cost: float = 0.002, floor: str = "-1", **signal_options
) -> str:
    return f"""(
WITH {_signals_sql(**signal_options)},
sizes AS (SELECT CAST(unnest({sizes}) AS INT) AS top_n),
earned AS (
    SELECT timeframe, top_n, period_end, sum((future_return - ln(1 + {cost})) / top_n) AS earnings
    FROM risers JOIN sizes ON pick_rank <= top_n AND rising >= top_n GROUP BY 1, 2, 3
)
SELECT timeframe, top_n, period_end, coalesce(earnings, 0) AS period_return,
       greatest({floor}, sum(period_return) OVER (PARTITION BY timeframe, top_n ORDER BY period_end))
           AS cumulative_return
FROM periods CROSS JOIN sizes LEFT JOIN earned USING (timeframe, top_n, period_end)
)"""


def _returns_with_volatility_sql(sizes: str) -> str:
    return f"""(
    SELECT timeframe, top_n, period_end, period_return, vol FROM {_backtest_sql(sizes)}
    JOIN (
        SELECT timeframe, {_period_end_sql("vol_date")} AS period_end, arg_max(vol_portfolio, vol_date) AS vol
        FROM market_volatility, {_TIMEFRAMES} WHERE isfinite(vol_portfolio) AND isodow(vol_date) <= 5 GROUP BY 1, 2
    ) USING (timeframe, period_end)
    WHERE period_return <> 0
)"""


def _picks_sql(timeframe: str, **signal_options) -> str:
    return f"""(
WITH {_signals_sql(**signal_options)}
SELECT *, period_end AS pick_date, ln(ratio) AS past_return,
       period_end = (SELECT max(period_end) FROM periods WHERE timeframe = '{timeframe}') AS is_latest
FROM risers WHERE timeframe = '{timeframe}' AND pick_rank <= 20 AND rising >= 20
)"""


MOMENTUM_BACKTEST = f"SELECT * EXCLUDE (top_n) FROM {_backtest_sql('[50]')}"

TOP_N_SWEEP = f"SELECT * FROM {_backtest_sql(_SWEEP_SIZES)}"

LOOKBACK_SWEEP = " UNION ALL ".join(
    f"""SELECT {lookback} AS lookback, * EXCLUDE (timeframe)
    FROM {_backtest_sql("[10, 20, 50, 100]", 0, "NULL", lookback=lookback, start="2014-01-01")} WHERE timeframe = 'M'"""
    for lookback in (1, 3, 6, 12)
)

_UNIVERSES = {
    "all": "true",
    "active": "symbol IN (SELECT symbol FROM products WHERE status = 'ACTIVE')",
}
SURVIVORSHIP_BIAS = " UNION ALL ".join(
    f"""SELECT '{name}' AS universe, * EXCLUDE (timeframe, top_n)
    FROM {_backtest_sql("[50]", universe=condition)} WHERE timeframe = 'M'"""
    for name, condition in _UNIVERSES.items()
)

SWEEP_CORRELATIONS = f"""
SELECT timeframe, top_n, count(vol) AS periods, {pearson_sql("period_return", "vol")} AS correlation
FROM {_RUNS} LEFT JOIN {_returns_with_volatility_sql(_SWEEP_SIZES)} USING (timeframe, top_n) GROUP BY 1, 2"""

ALIGN_WITH_VOLATILITY = f"SELECT * FROM {_returns_with_volatility_sql(_SWEEP_SIZES)}"

STRATEGY_VS_VOLATILITY = f"""
SELECT timeframe, period_end, period_return, vol,
       CASE WHEN min(period_return) OVER run < max(period_return) OVER run
            THEN (period_return - avg(period_return) OVER run) / stddev_pop(period_return) OVER run END AS return_z,
       CASE WHEN min(vol) OVER run < max(vol) OVER run
            THEN (vol - avg(vol) OVER run) / stddev_pop(vol) OVER run END AS vol_z,
       {pearson_sql("period_return", "vol", "OVER run")} AS correlation
FROM {_returns_with_volatility_sql("[55]")} WINDOW run AS (PARTITION BY timeframe)"""

STRATEGY_SIGNIFICANCE = f"""
SELECT timeframe, top_n, count(period_return) AS periods, avg(period_return) AS mean_return,
       stddev_samp(period_return) AS std_return,
       CASE WHEN min(period_return) < max(period_return) THEN mean_return * sqrt(periods) / std_return END
           AS t_statistic
FROM {_RUNS} LEFT JOIN (SELECT * FROM {_backtest_sql(_SWEEP_SIZES)} WHERE period_return <> 0) USING (timeframe, top_n)
GROUP BY 1, 2"""

TOP_N_PICKS = f"SELECT pick_date, symbol, pick_rank, past_return FROM {_picks_sql('D')}"

LATEST_PICKS = f"SELECT symbol, pick_date, pick_rank, past_return FROM {_picks_sql('D')} WHERE is_latest"

MOST_PICKED = f"""
SELECT symbol, CAST(row_number() OVER (ORDER BY count(*) DESC, symbol) AS INT) AS place, count(*) AS times_picked
FROM {_picks_sql("D")} GROUP BY symbol QUALIFY place <= 20"""

POSITION_RETURNS = f"""
SELECT pick_date, symbol, future_return, future_return / 20 AS gross_return,
       (future_return - ln(1.002)) / 20 AS net_return
FROM {_picks_sql("D")}"""

UNVERIFIED_PICKS = f"""
SELECT period_end, count(*) FILTER (migration_ms > start_ms) AS imported_picks,
       count(*) FILTER (validation_ms > start_ms OR validation_ms IS NULL) AS unverified_picks,
       unverified_picks / 20 AS unverified_share
FROM (
    SELECT *, epoch_ms(date_trunc('month', period_end) - INTERVAL 1 MONTH) AS start_ms
    FROM {_picks_sql("M", start="2014-01-01")}
) LEFT JOIN (SELECT DISTINCT * FROM products) USING (symbol) GROUP BY 1"""

MOMENTUM_REGRESSION = f"""
WITH {_signals_sql()},
points AS (
    SELECT period_end, ln(ratio) AS x, future_return AS y FROM signals WHERE timeframe = 'M' AND x + y IS NOT NULL
)
SELECT period_end, count(*) AS symbols, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       {pearson_sql("x", "y")} AS correlation
FROM points GROUP BY 1 HAVING count(*) >= 3 AND min(x) < max(x)"""

TRADER_EQUITY_RETURNS = f"""
WITH {QUOTES},
gains AS (
    SELECT symbol, arg_max(quote, quote_date) / arg_min(quote, quote_date) - 1 AS gain FROM quotes
    WHERE quote_date BETWEEN DATE '2020-06-22' AND DATE '2021-06-21' GROUP BY 1 HAVING count(*) >= 2
),
tenths AS (
    SELECT *, 10 * (row_number() OVER (ORDER BY trader_equity, symbol) - 1) // count(*) OVER () + 1 AS tenth
    FROM gains JOIN (SELECT DISTINCT * FROM products) USING (symbol) WHERE isfinite(trader_equity)
)
SELECT CAST(tenth AS INT) AS equity_tenth, count(*) AS symbols, min(trader_equity) AS min_equity,
       max(trader_equity) AS max_equity, avg(gain) AS mean_return, median(gain) AS median_return
FROM tenths GROUP BY 1"""
