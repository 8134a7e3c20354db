"""DuckDB SQL for the results of `plans.quotes`."""

from tickwright.plans.common_sql import QUOTES, WEEKDAY_QUOTES, dense_panel_sql

_SYMBOL_DATE_WINDOW = "PARTITION BY symbol ORDER BY quote_date"

QUOTE_HISTORY_AUDIT = f"""
WITH {WEEKDAY_QUOTES},
steps AS (
    SELECT *, lag(quote_date) OVER w AS previous_date, abs(ln(quote / lag(quote) OVER w)) AS move,
           row_number() OVER w - row_number() OVER (PARTITION BY symbol, quote ORDER BY quote_date) AS run
    FROM quotes WINDOW w AS ({_SYMBOL_DATE_WINDOW})
),
measured AS (
    SELECT *, count(*) OVER (PARTITION BY symbol, quote, run) AS flat,
           (SELECT count(*) FROM (SELECT DISTINCT quote_date AS day FROM weekday_quotes)
            WHERE day > s.previous_date AND day < s.quote_date) AS hole
    FROM steps AS s
),
histories AS (
    SELECT symbol, count(*) AS usable, min(quote_date) AS first_date, max(quote_date) AS last_date,
           CAST(sum(hole) AS BIGINT) AS missing, max(hole) AS hole, max(flat) AS flat, max(move) AS largest_move
    FROM measured GROUP BY 1
),
loads AS (SELECT symbol, count(*) AS loaded, count(DISTINCT quote_date) AS dates FROM daily_quotes GROUP BY 1)
SELECT symbol, status, coalesce(loaded - dates, 0) AS superseded, coalesce(dates, 0) - coalesce(usable, 0) AS unusable,
       coalesce(usable, 0) AS quotes, first_date, last_date, coalesce(missing, 0) AS missing_days,
       coalesce(hole, 0) AS longest_hole, coalesce(flat, 0) AS longest_flat, largest_move
FROM loads LEFT JOIN histories USING (symbol) FULL JOIN (SELECT DISTINCT symbol, status FROM products) USING (symbol)"""

UNIVERSE_SUMMARY = """
SELECT count(DISTINCT symbol) AS total_products, count(DISTINCT symbol) FILTER (status = 'ACTIVE') AS active_products,
       count(DISTINCT symbol) FILTER (status = 'DELETED') AS deleted_products,
       coalesce(list_sort(list_distinct(list(status))), []) AS statuses,
       (SELECT count(DISTINCT symbol) FROM daily_quotes) AS panel_products,
       (SELECT count(DISTINCT quote_date) FROM daily_quotes WHERE isodow(quote_date) <= 5) AS panel_weekdays
FROM products"""

FIND_PRODUCTS = """
WITH described AS (
    SELECT DISTINCT symbol, split_part(symbol, '.', 1) AS ticker,
           CASE WHEN contains(symbol, '.') THEN substr(symbol, strpos(symbol, '.') + 1) END AS risk_suffix, status,
           CASE WHEN migration_ms BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(migration_ms) END
               AS migration_ts,
           CASE WHEN validation_ms BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(validation_ms) END
               AS validation_ts
    FROM products
)
SELECT 'all' AS selection, * FROM described
UNION ALL SELECT 'active', * FROM described WHERE status = 'ACTIVE'
UNION ALL SELECT 'deleted', * FROM described WHERE status = 'DELETED'
UNION ALL SELECT 'search', * FROM described WHERE contains(symbol, 'QX')"""

RECENT_ACTIVE_QUOTES = f"""
WITH {QUOTES}
SELECT * FROM quotes
WHERE symbol IN (SELECT symbol FROM products WHERE status = 'ACTIVE')
  AND DATE '2021-06-22' - quote_date BETWEEN 1 AND 240"""

ALIGN_QUOTE_PANEL = f"""
WITH {QUOTES}, {dense_panel_sql("quotes")}
SELECT symbol, quote_date, quote, last_value(quote IGNORE NULLS) OVER ({_SYMBOL_DATE_WINDOW}) AS forward_quote,
       last_value(quote IGNORE NULLS) OVER ({_SYMBOL_DATE_WINDOW} DESC) AS backward_quote
FROM panel"""

WIDE_QUOTE_PANEL = f"""
WITH {QUOTES}
SELECT quote_date, max(quote) FILTER (symbol = 'AXQV.4.1') AS axqv, max(quote) FILTER (symbol = 'EKZW.4.12') AS ekzw,
       max(quote) FILTER (symbol = 'IJVQ.4.7') AS ijvq, max(quote) FILTER (symbol = 'OQXK.4.20') AS oqxk,
       max(quote) FILTER (symbol = 'UZJX.4.24') AS uzjx, max(quote) FILTER (symbol = 'YQZA.4.3') AS yqza
FROM quotes GROUP BY 1 HAVING coalesce(axqv, ekzw, ijvq, oqxk, uzjx, yqza) IS NOT NULL"""

PERIOD_LAST = f"""
WITH {WEEKDAY_QUOTES}
SELECT symbol, timeframe,
       CASE timeframe WHEN 'W' THEN quote_date + CAST(5 - isodow(quote_date) AS INT) ELSE last_day(quote_date) END
           AS period_end,
       quote_date, quote
FROM weekday_quotes, (VALUES ('W'), ('M')) AS timeframes(timeframe)
QUALIFY row_number() OVER (PARTITION BY symbol, timeframe, period_end ORDER BY quote_date DESC) = 1"""

LAST_N_ROWS = f"""
WITH {QUOTES}
SELECT symbol, 'head' AS edge, CAST(row_number() OVER ({_SYMBOL_DATE_WINDOW}) AS INT) AS row_no, quote_date, quote
FROM quotes QUALIFY row_no <= 5
UNION ALL
SELECT symbol, 'tail', CAST(row_number() OVER ({_SYMBOL_DATE_WINDOW} DESC) AS INT) AS row_no, quote_date, quote
FROM quotes QUALIFY row_no <= 21"""

LOG_RETURNS = f"""
WITH {WEEKDAY_QUOTES}, {dense_panel_sql("weekday_quotes")}
SELECT symbol, quote_date, log_return FROM panel WHERE log_return IS NOT NULL"""

SHIFT_RETURNS = f"""
WITH {WEEKDAY_QUOTES}, {dense_panel_sql("weekday_quotes")}
SELECT * FROM (SELECT symbol, quote_date, lag(log_return) OVER ({_SYMBOL_DATE_WINDOW}) AS log_return FROM panel)
WHERE log_return IS NOT NULL"""

RETURN_FEATURES = f"""
WITH {WEEKDAY_QUOTES}, {dense_panel_sql("weekday_quotes")}
SELECT *, lag(log_return) OVER ({_SYMBOL_DATE_WINDOW}) AS past_return, lead(log_return) OVER ({_SYMBOL_DATE_WINDOW}) AS future_return
FROM panel QUALIFY coalesce(quote, log_return, past_return, future_return) IS NOT NULL"""

SIMPLE_RETURNS = f"""
WITH {WEEKDAY_QUOTES}, {dense_panel_sql("weekday_quotes")},
filled AS (SELECT *, last_value(quote IGNORE NULLS) OVER ({_SYMBOL_DATE_WINDOW}) AS price FROM panel),
steps AS (
    SELECT symbol, quote_date, price / lag(price) OVER ({_SYMBOL_DATE_WINDOW}) - 1 AS simple_return
    FROM filled WHERE price IS NOT NULL
)
SELECT *, product(1 + simple_return) OVER ({_SYMBOL_DATE_WINDOW}) - 1 AS compounded_return FROM steps"""

MOMENTUM_FACTOR = f"""
WITH {WEEKDAY_QUOTES},
months AS (
    SELECT symbol, last_day(quote_date) AS period_end, arg_max(quote, quote_date) AS quote
    FROM weekday_quotes WHERE quote_date >= DATE '2014-01-01' GROUP BY 1, 2
)
SELECT symbol, CAST(datediff('month', earlier.period_end, later.period_end) AS INT) AS lookback, later.period_end,
       ln(later.quote / earlier.quote) AS factor
FROM months AS later JOIN months AS earlier USING (symbol) WHERE lookback IN (1, 3, 6, 12)"""

TOTAL_RETURN = f"""
WITH {WEEKDAY_QUOTES}, {dense_panel_sql("weekday_quotes")}
SELECT symbol, arg_max(quote, quote_date) / arg_min(quote, quote_date) - 1 AS price_return,
       coalesce(sum(log_return), 0) AS log_return_sum,
       exp(ln(arg_max(quote, quote_date)) - ln(arg_min(quote, quote_date))) - 1 AS log_as_simple,
       coalesce(product(growth), 1) - 1 AS compounded_return
FROM (SELECT *, quote / lag(quote) OVER ({_SYMBOL_DATE_WINDOW}) AS growth FROM panel WHERE quote IS NOT NULL) GROUP BY 1"""
