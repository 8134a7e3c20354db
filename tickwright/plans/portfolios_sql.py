"""DuckDB SQL for the results of `plans.portfolios`."""

from tickwright.plans.common_sql import (
    QUOTES,
    WEEKDAY_QUOTES,
    dense_panel_sql,
    pearson_sql,
)
from tickwright.plans.screens_sql import members

_BASKETS = """
members AS (SELECT DISTINCT account_id, symbol FROM account_records WHERE kind = 'position' AND symbol IS NOT NULL)"""
_HELD_QUOTES = "held AS (SELECT * FROM members JOIN quotes USING (symbol))"


def _filled_prices_sql(group_key: str) -> str:
    return f"""
    SELECT {group_key}, symbol, quote_date,
           coalesce(last_value(quote IGNORE NULLS) OVER (PARTITION BY {group_key}, symbol ORDER BY quote_date DESC),
                    last_value(quote IGNORE NULLS) OVER (PARTITION BY {group_key}, symbol ORDER BY quote_date)) AS quote
    FROM (SELECT DISTINCT {group_key}, symbol FROM held) JOIN (SELECT DISTINCT {group_key}, quote_date FROM held) USING ({group_key})
    LEFT JOIN held USING ({group_key}, symbol, quote_date)"""


_COMMON_DATE_PRICES = """
    SELECT account_id, symbol, quote_date, quote FROM held
    QUALIFY count(*) OVER (PARTITION BY account_id, quote_date)
          = count(DISTINCT symbol) OVER (PARTITION BY account_id)"""


def _portfolio_curves_sql(group_key: str, prices_sql: str) -> str:
    return f"""{_HELD_QUOTES},
moves AS (
    SELECT *, quote / lag(quote) OVER (PARTITION BY {group_key}, symbol ORDER BY quote_date) - 1 AS move FROM ({prices_sql})
),
days AS (
    SELECT {group_key}, quote_date, sum(move) / greatest(count(*) FILTER (move <> 0), 1) AS gain FROM moves GROUP BY 1, 2
),
compounded AS (SELECT *, product(1 + gain) OVER (PARTITION BY {group_key} ORDER BY quote_date) - 1 AS total FROM days)
SELECT {group_key}, quote_date, coalesce(gain, lead(gain) OVER w) AS period_return,
       coalesce(total, lead(total) OVER w) AS cumulative_return
FROM compounded WINDOW w AS (PARTITION BY {group_key} ORDER BY quote_date)"""


PORTFOLIO_CURVE = f"WITH {QUOTES}, {_BASKETS}, {_portfolio_curves_sql('account_id', _filled_prices_sql('account_id'))}"

COMMON_DATES = f"WITH {QUOTES}, {_BASKETS}, {_HELD_QUOTES} {_COMMON_DATE_PRICES}"

COMMON_DATES_PORTFOLIO = f"WITH {QUOTES}, {_BASKETS}, {_portfolio_curves_sql('account_id', _COMMON_DATE_PRICES)}"

SCREEN_PORTFOLIO_CURVES = (
    f"WITH {members()}, {_portfolio_curves_sql('screen', _filled_prices_sql('screen'))}"
)

BASKET_CORRELATIONS = f"""
WITH {WEEKDAY_QUOTES}, {dense_panel_sql("weekday_quotes")}, {_BASKETS},
held AS (SELECT * FROM members JOIN panel USING (symbol) WHERE log_return IS NOT NULL)
SELECT account_id, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS common_days,
       {pearson_sql("a.log_return", "b.log_return")} AS correlation
FROM held AS a JOIN held AS b USING (account_id, quote_date) WHERE a.symbol < b.symbol
GROUP BY 1, 2, 3 HAVING count(*) >= 21"""
