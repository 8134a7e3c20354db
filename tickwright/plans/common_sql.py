"""DuckDB SQL fragments that several queries' statements share.

The statements are written for clarity, with dense grids and whole-group windows, and not the way the jobs run.
"""

DECIMAL_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
TRIMMED_LINE = (
    "trim(line_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
)
JSON_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"

QUOTES = """
newest_quotes AS (
    SELECT symbol, quote_date, quote FROM daily_quotes
    QUALIFY row_number() OVER (PARTITION BY symbol, quote_date ORDER BY seq DESC) = 1
),
quotes AS (SELECT * FROM newest_quotes WHERE isfinite(quote) AND quote > 0)"""

WEEKDAY_QUOTES = f"""{QUOTES},
weekday_quotes AS (SELECT * FROM quotes WHERE isodow(quote_date) <= 5)"""


def parse_number_sql(text: str) -> str:
    """A finite decimal number, or null."""
    is_decimal = f"regexp_full_match({text}, '{DECIMAL_NUMBER}')"
    return f"CASE WHEN {is_decimal} AND isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END"


def parse_epoch_millis_sql(text: str) -> str:
    """Thirteen digits of epoch milliseconds as a time, or null."""
    return f"CASE WHEN regexp_full_match({text}, '[0-9]{{13}}') THEN epoch_ms(TRY_CAST({text} AS BIGINT)) END"


def json_number_sql(document: str, path: str, data_type: str = "DOUBLE") -> str:
    """The number at a JSON path, or null."""
    value = f"TRY_CAST(json_extract_string({document}, '{path}') AS {data_type})"
    return f"CASE WHEN json_type({document}, '{path}') IN {JSON_NUMBER_TYPES} THEN {value} END"


def is_market_open_sql(ts: str) -> str:
    """Whether the currency market trades at a time."""
    return f"""NOT (isodow({ts}) = 6 OR (isodow({ts}) = 5 AND hour({ts}) = 23)
        OR (isodow({ts}) = 7 AND hour({ts}) < 21))"""


def pearson_sql(x: str, y: str, over: str = "") -> str:
    """Pearson's correlation, null if either value is constant."""
    both_vary = " AND ".join(
        f"min({value}) {over} < max({value}) {over}" for value in (x, y)
    )
    return f"CASE WHEN {both_vary} THEN corr({x}, {y}) {over} END"


def dense_panel_sql(quotes: str) -> str:
    """`panel`: every symbol of `quotes` on every date of it, with the quote and the log return since the day before."""
    return f"""
panel AS (
    SELECT symbol, quote_date, quote,
           ln(quote / lag(quote) OVER (PARTITION BY symbol ORDER BY quote_date)) AS log_return
    FROM (SELECT DISTINCT symbol FROM {quotes})
    CROSS JOIN (SELECT DISTINCT quote_date FROM {quotes})
    LEFT JOIN {quotes} USING (symbol, quote_date)
)"""
