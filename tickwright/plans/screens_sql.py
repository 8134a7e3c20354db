"""DuckDB SQL for the results of `plans.screens`."""

from tickwright.plans.common_sql import QUOTES
from tickwright.plans.payloads_sql import UNIVERSE_SNAPSHOT

_QUOTE_METRICS = f"""{QUOTES},
in_period AS (
    SELECT *, max(quote) OVER (PARTITION BY symbol, metric_period ORDER BY quote_date) AS peak
    FROM quotes, (VALUES ('1m', 1), ('3m', 3), ('6m', 6), ('12m', 12), ('2y', 24), ('actual', NULL))
        AS periods(metric_period, months)
    WHERE quote_date < DATE '2021-06-22' AND (months IS NULL OR quote_date >= DATE '2021-06-22' - to_months(months))
),
period_figures AS (
    SELECT symbol, metric_period, 100 * (arg_max(quote, quote_date) / arg_min(quote, quote_date) - 1) AS "return",
           min(100 * (quote / peak - 1)) AS drawdown, "return" / nullif(abs(drawdown), 0) AS return_drawdown,
           CASE WHEN metric_period = 'actual' THEN CAST(DATE '2021-06-22' - min(quote_date) AS DOUBLE) END
               AS days_listed
    FROM in_period GROUP BY 1, 2
),
quote_metrics AS (
    SELECT symbol, metric, metric_period, metric_value
    FROM period_figures UNPIVOT (metric_value FOR metric IN ("return", drawdown, return_drawdown, days_listed))
)"""


def members(rules_relation: str = "screen_rules") -> str:
    """Build the `quotes`, `quote_metrics` and `members` CTEs. Members are products that satisfy all rules of a screen."""
    return f"""{_QUOTE_METRICS},
last_scores AS (
    SELECT * FROM product_scores WHERE eod_ts < TIMESTAMP '2021-06-22'
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY eod_ts DESC, seq DESC) = 1
),
catalogue AS (SELECT DISTINCT * FROM products),
metrics AS (
    SELECT * FROM quote_metrics
    UNION ALL
    SELECT symbol, unnest(['investors', 'trades', 'trader_equity', 'current_investment_usd', 'divergence', 'var']),
           'actual', unnest([investors, trades, trader_equity, current_investment_usd, divergence, value_at_risk])
    FROM catalogue
    UNION ALL
    SELECT symbol, unnest(['Ex', 'Mc', 'Rs', 'Ra', 'Os', 'Cs', 'Dc', 'La', 'Pf', 'Sc', 'R+', 'R-', 'd-score']),
           'actual', unnest([ex, mc, rs, ra, os, cs, dc, la, pf, cp, rp, rm, ds])
    FROM last_scores
),
members AS (
    SELECT screen, symbol FROM {rules_relation} CROSS JOIN catalogue LEFT JOIN metrics USING (symbol, metric, metric_period)
    GROUP BY 1, 2
    HAVING bool_and(coalesce(isfinite(metric_value)
        AND (min_value IS NULL OR isnan(min_value) OR round(metric_value, 6) >= min_value)
        AND (max_value IS NULL OR isnan(max_value) OR round(metric_value, 6) <= max_value), false))
)"""


SCREENING_METRICS = f"WITH {_QUOTE_METRICS} SELECT * FROM quote_metrics"

SCREEN_PRODUCTS = f"WITH {members()} SELECT * FROM members"

SCREENED_QUOTES = f"""
WITH {members()}
SELECT screen, symbol, quote_date, quote, size AS members
FROM (SELECT *, count(*) OVER (PARTITION BY screen) AS size FROM members) JOIN quotes USING (symbol)"""

RANKED_PAGE = f"""
WITH {members()},
gains AS (
    SELECT symbol, metric_value AS return_12m FROM quote_metrics WHERE metric = 'return' AND metric_period = '12m'
)
SELECT screen, symbol,
       row_number() OVER (PARTITION BY screen ORDER BY round(return_12m, 6) DESC NULLS LAST, symbol) AS place,
       (place - 1) // 50 AS page_no, return_12m
FROM members LEFT JOIN gains USING (symbol)"""

_EXPLORATION_RULES = """
(VALUES ('', 'drawdown', -10e0, 0e0, '6m'), ('', 'return', 5e0, 100e0, '1m'), ('', 'Os', 8e0, 10e0, 'actual'))
    AS rules(screen, metric, min_value, max_value, metric_period)"""

FILTERED_PRODUCT_QUOTES = f"""
WITH {members(_EXPLORATION_RULES)}
SELECT * FROM quotes SEMI JOIN members USING (symbol)
WHERE quote_date BETWEEN DATE '2020-10-25' AND DATE '2021-06-21'"""

UNION_SCREENS = f"""
WITH {members()}
SELECT symbol, list(screen ORDER BY screen) AS screens, count(*) AS screen_count FROM members GROUP BY 1"""

INTERSECT_UNIVERSE = f"SELECT symbol FROM ({SCREEN_PRODUCTS}) INTERSECT SELECT symbol FROM ({UNIVERSE_SNAPSHOT})"
