"""DuckDB SQL equivalents of the queries in `plans.accounts`."""

from tickwright.plans.common_sql import QUOTES, json_number_sql
from tickwright.plans.payloads_sql import PAYLOADS

_REQUESTS = f"""(
    SELECT payload_id, logged_at, account_id, order_id, endpoint, document ->> '$.side' AS body_side,
           document ->> '$.type' AS order_type, document ->> '$.productName' AS symbol,
           {json_number_sql("document", "$.amount", "DECIMAL(18, 2)")} AS amount,
           {json_number_sql("document", "$.quote")} AS quote,
           {json_number_sql("document", "$.thresholdParameters.quoteStopLoss")} AS stop_loss,
           {json_number_sql("document", "$.thresholdParameters.quoteTakeProfit")} AS take_profit
    FROM {PAYLOADS} WHERE json_type(document) = 'OBJECT' OR endpoint = 'cancel'
)"""

SCAN_ORDER_LOG = f"""
SELECT payload_id, logged_at, account_id, order_id,
       CASE WHEN endpoint IN ('buy', 'sell') THEN 'market' WHEN endpoint = 'update' THEN 'update'
            WHEN body_side = 'BUY' AND order_type = 'LESS_THAN_EQUAL' THEN 'buy_limit'
            WHEN body_side = 'BUY' AND order_type = 'GREATER_THAN_EQUAL' THEN 'buy_stop' ELSE 'other' END AS order_kind,
       CASE WHEN endpoint IN ('buy', 'sell') THEN upper(endpoint) ELSE body_side END AS side,
       symbol, amount, quote, stop_loss, take_profit
FROM {_REQUESTS} WHERE endpoint IN ('buy', 'sell', 'raise', 'update')"""

_MARKET_ORDERS = f"""(
    SELECT payload_id, logged_at, CAST(logged_at AS DATE) AS day, account_id, side, symbol,
           CAST(amount AS DOUBLE) AS amount
    FROM ({SCAN_ORDER_LOG}) WHERE order_kind = 'market' AND symbol IS NOT NULL AND amount > 0
)"""

ACCOUNT_LEDGER = f"""
WITH RECURSIVE {QUOTES},
fills AS MATERIALIZED (
    SELECT account_id, o.symbol, quote_date, quote, CASE side WHEN 'BUY' THEN amount ELSE -amount END / quote AS wanted,
           row_number() OVER (PARTITION BY account_id, o.symbol ORDER BY logged_at, payload_id) AS step
    FROM {_MARKET_ORDERS} AS o ASOF JOIN quotes AS q ON o.symbol = q.symbol AND day <= quote_date
),
replay AS (
    SELECT DISTINCT account_id, symbol, CAST(0 AS BIGINT) AS step, CAST(NULL AS DATE) AS since,
           CAST(0 AS DOUBLE) AS units, CAST(0 AS DOUBLE) AS cash, false AS has_bought
    FROM fills
    UNION ALL
    SELECT f.account_id, f.symbol, f.step, quote_date, greatest(units + wanted, 0),
           cash - greatest(wanted, -units) * quote - 0.002 * abs(greatest(wanted, -units)) * quote,
           has_bought OR wanted > 0
    FROM replay AS r JOIN fills AS f ON f.account_id = r.account_id AND f.symbol = r.symbol AND f.step = r.step + 1
),
days AS (
    SELECT account_id, symbol, quote_date, units, units * quote AS market_value, units * quote + cash AS profit
    FROM replay JOIN quotes USING (symbol) WHERE has_bought AND since <= quote_date
    QUALIFY step = max(step) OVER (PARTITION BY account_id, symbol, quote_date)
)
SELECT *, 0.2 * greatest(max(profit) OVER (PARTITION BY account_id, symbol ORDER BY quote_date), 0) AS performance_fee,
       profit - performance_fee AS net_profit
FROM days"""

INVESTOR_TIMING = f"""
WITH {QUOTES},
moves AS (
    SELECT symbol, quote_date, ln(quote / lag(quote, 5) OVER w) AS past, ln(lead(quote, 5) OVER w / quote) AS coming
    FROM quotes WINDOW w AS (PARTITION BY symbol ORDER BY quote_date)
),
sides AS (
    SELECT o.symbol, side, count(*) AS orders, count(past + coming) AS measured_orders,
           sum(amount * (past + 0 * coming)) / sum(amount + 0 * (past + coming)) AS return_before,
           sum(amount * (coming + 0 * past)) / sum(amount + 0 * (past + coming)) AS return_after
    FROM {_MARKET_ORDERS} AS o ASOF LEFT JOIN moves AS m ON o.symbol = m.symbol AND day > quote_date
    GROUP BY 1, 2
)
SELECT *, (return_after - usual_return) * CASE side WHEN 'BUY' THEN 1 ELSE -1 END AS timing_gain
FROM sides LEFT JOIN (SELECT symbol, avg(coming) AS usual_return FROM moves GROUP BY 1) USING (symbol)"""

CONDITIONAL_ORDER_STATE = f"""
WITH ordered AS (
    SELECT *, row_number() OVER w AS step, count(*) FILTER (endpoint = 'raise') OVER w AS raises
    FROM {_REQUESTS}
    WHERE endpoint IN ('raise', 'update', 'cancel') AND account_id IS NOT NULL AND order_id IS NOT NULL
    WINDOW w AS (PARTITION BY account_id, order_id ORDER BY logged_at, payload_id)
)
SELECT account_id, order_id, first(symbol ORDER BY step) AS symbol, first(order_type ORDER BY step) AS order_type,
       arg_max(amount, step) AS amount, arg_max(quote, step) AS quote, arg_max(stop_loss, step) AS stop_loss,
       arg_max(take_profit, step) AS take_profit, count(*) - 1 AS updates, max(logged_at) AS changed_at
FROM ordered WHERE CASE WHEN endpoint = 'raise' THEN raises = 1 ELSE raises >= 1 END
GROUP BY 1, 2 HAVING NOT bool_or(endpoint = 'cancel')"""

_CURRENT_RECORDS = """(
    SELECT * FROM account_records
    QUALIFY row_number() OVER (PARTITION BY account_id, kind, record_id ORDER BY seq DESC) = 1
)"""

ACCOUNT_RECORDS_BY_STATUS = f"""
SELECT account_id, kind, record_id, status, symbol, amount FROM {_CURRENT_RECORDS}
WHERE (kind = 'trade' AND status IN ('open', 'closed')) OR (kind = 'order' AND status = 'executed')
   OR (kind = 'conditional_order' AND status IN ('pending', 'executed', 'rejected', 'cancelled', 'deleted'))"""

ACCOUNT_POSITIONS = f"""
WITH records AS {_CURRENT_RECORDS}
SELECT account_id, symbol, count(*) AS positions, CAST(sum(amount) AS DECIMAL(28, 2)) AS invested,
       (SELECT count(*) FROM records AS t
        WHERE t.account_id = p.account_id AND t.symbol = p.symbol AND t.kind = 'trade' AND t.status = 'open')
           AS open_trades,
       (SELECT a.amount FROM records AS a
        WHERE a.account_id = p.account_id AND a.kind = 'account' ORDER BY a.seq DESC LIMIT 1) AS account_amount
FROM records AS p WHERE kind = 'position' AND symbol IS NOT NULL GROUP BY 1, 2"""
