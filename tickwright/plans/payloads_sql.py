"""DuckDB SQL for the results of `plans.payloads`."""

from tickwright.plans.common_sql import QUOTES, json_number_sql
from tickwright.sources.tables import SCORE_COLUMNS

PAYLOADS = """(
    SELECT *, TRY_CAST(body AS JSON) AS document, CAST(logged_at AS DATE) AS snapshot_date
    FROM (SELECT DISTINCT * FROM api_payloads)
)"""

_NUMBERS_OR_NULL = "['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL']"
_IS_LATEST_FETCH = "row_number() OVER (PARTITION BY symbol, snapshot_date ORDER BY logged_at DESC, payload_id DESC) = 1"


def _unnest_entries_sql(payloads_sql: str, json_path: str = "$") -> str:
    return f"""(
    SELECT * EXCLUDE (body, document, entries), unnest(entries) AS entry,
           CAST(unnest(range(len(entries))) AS INT) AS entry_no
    FROM (SELECT *, json_extract(document, '{json_path}[*]') AS entries FROM {payloads_sql}
          WHERE json_type(document, '{json_path}') = 'ARRAY')
)"""


def _json_timestamp_sql(json_path: str, millis_per_unit: int = 1) -> str:
    millis = f"{json_number_sql('entry', json_path)} * {millis_per_unit}"
    return f"CASE WHEN {millis} BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(CAST({millis} AS BIGINT)) END"


_QUOTE_HISTORIES = f"""(
    SELECT * FROM {PAYLOADS}
    WHERE endpoint = 'quotes' AND symbol IS NOT NULL AND json_type(document) = 'ARRAY'
      AND len(list_filter(json_extract(document, '$[*]'), lambda pair: (
          json_array_length(pair) = 2 AND json_type(pair, '$[0]') IN ('BIGINT', 'UBIGINT')
          AND list_contains({_NUMBERS_OR_NULL}, json_type(pair, '$[1]'))) IS NOT TRUE)) = 0
)"""


def _quote_rows_sql(payloads_sql: str) -> str:
    return f"(SELECT *, {_json_timestamp_sql('$[0]')} AS ts, {json_number_sql('entry', '$[1]')} AS quote FROM {_unnest_entries_sql(payloads_sql)})"


def _score_rows_sql(payloads_sql: str) -> str:
    score_columns_sql = ", ".join(
        f"{json_number_sql('entry', f'$[2][{i}]')} AS {name}"
        for i, name in enumerate(SCORE_COLUMNS[1:])
    )
    return f"""(
    SELECT payload_id, entry_no, snapshot_date, symbol, {_json_timestamp_sql("$[0]")} AS eod_ts, {json_number_sql("entry", "$[1]")} AS dp,
           {score_columns_sql}, {_json_timestamp_sql("$[3]")} AS fcal_ts, {_json_timestamp_sql("$[4]")} AS lcal_ts
    FROM {_unnest_entries_sql(payloads_sql)}
    WHERE json_array_length(entry) = 5 AND json_array_length(entry, '$[2]') = 13 AND eod_ts IS NOT NULL
      AND list_has_all({_NUMBERS_OR_NULL}, json_type(entry, ['$[1]', '$[3]', '$[4]']) || json_type(entry, '$[2][*]'))
)"""


SCAN_QUOTE_HISTORY = f"""
SELECT payload_id, entry_no, symbol, ts, quote FROM {_quote_rows_sql(_QUOTE_HISTORIES)}
WHERE CAST(ts AS DATE) < snapshot_date"""

SCAN_SCORE_HISTORY = f"""
SELECT * EXCLUDE (snapshot_date)
FROM {_score_rows_sql(f"(SELECT * FROM {PAYLOADS} WHERE endpoint = 'scores' AND symbol IS NOT NULL)")}"""

SCAN_CANDLES = f"""
SELECT payload_id, entry_no, symbol, resolution, {_json_timestamp_sql("$.timestamp", 1000)} AS ts,
       {", ".join(f"{json_number_sql('entry', f'$.candle.{name}')} AS {name}" for name in ("open", "high", "low", "close"))}
FROM {_unnest_entries_sql(PAYLOADS, "$.candles")} WHERE endpoint = 'candles' AND symbol IS NOT NULL"""

FAILED_FETCHES = f"""
WITH fetches AS MATERIALIZED (
    SELECT payload_id, logged_at, endpoint, symbol, resolution,
           CASE WHEN symbol IS NULL AND endpoint <> 'catalogue' THEN 'no_symbol'
                WHEN regexp_full_match(coalesce(body, ''), '[[:space:]]*') THEN 'empty'
                WHEN document IS NULL THEN 'malformed'
                WHEN CASE endpoint WHEN 'quotes' THEN payload_id IN (SELECT payload_id FROM {_QUOTE_HISTORIES})
                                   WHEN 'scores' THEN json_type(document) = 'ARRAY'
                                   WHEN 'candles' THEN json_type(document, '$.candles') = 'ARRAY'
                                   ELSE json_type(document, '$.content') = 'ARRAY' END IS NOT TRUE THEN 'wrong_shape'
           END AS reason
    FROM {PAYLOADS} WHERE endpoint IN ('quotes', 'scores', 'candles', 'catalogue')
)
SELECT *, (SELECT first(g.payload_id ORDER BY g.logged_at, g.payload_id) FROM fetches AS g
           WHERE g.reason IS NULL AND g.endpoint = f.endpoint AND g.endpoint <> 'catalogue' AND g.symbol = f.symbol
             AND g.resolution IS NOT DISTINCT FROM f.resolution
             AND (g.logged_at, g.payload_id) > (f.logged_at, f.payload_id)) AS recovered_by
FROM fetches AS f WHERE reason IS NOT NULL"""

BULK_QUOTE_SNAPSHOT = f"""
WITH fetches AS (
    SELECT * FROM {_QUOTE_HISTORIES} WHERE symbol IN (SELECT symbol FROM products) QUALIFY {_IS_LATEST_FETCH}
)
SELECT snapshot_date, symbol, ts, quote FROM {_quote_rows_sql("fetches")}
QUALIFY snapshot_date - CAST(min(ts) OVER (PARTITION BY payload_id) AS DATE) BETWEEN 750 AND 100000
    AND snapshot_date - CAST(ts AS DATE) BETWEEN 1 AND 1250
    AND row_number() OVER (PARTITION BY payload_id, ts ORDER BY entry_no DESC) = 1"""

BULK_SCORE_SNAPSHOT = f"""
WITH score_fetches AS (
    SELECT * FROM {PAYLOADS}
    WHERE endpoint = 'scores' AND json_type(document) = 'ARRAY'
      AND symbol IN (SELECT symbol FROM ({BULK_QUOTE_SNAPSHOT}))
    QUALIFY {_IS_LATEST_FETCH}
)
SELECT * EXCLUDE (payload_id, entry_no) FROM {_score_rows_sql("score_fetches")}
QUALIFY row_number() OVER (PARTITION BY payload_id, eod_ts ORDER BY entry_no DESC) = 1"""

UNIVERSE_SNAPSHOT = f"""
SELECT payload_id, entry_no, snapshot_date, entry ->> '$.productName' AS symbol, entry ->> '$.status' AS status,
       {_json_timestamp_sql("$.migrationDate")} AS migration_ts, {_json_timestamp_sql("$.validationDate")} AS validation_ts
FROM {_unnest_entries_sql(PAYLOADS, "$.content")} WHERE endpoint = 'catalogue'"""

REFRESH_QUOTE_STORE = f"""
WITH {QUOTES},
incoming AS (
    SELECT symbol, CAST(ts AS DATE) AS quote_date, quote FROM {_quote_rows_sql(_QUOTE_HISTORIES)}
    WHERE quote IS NOT NULL AND quote_date < snapshot_date
    QUALIFY row_number() OVER (
        PARTITION BY symbol, quote_date ORDER BY logged_at DESC, payload_id DESC, entry_no DESC
    ) = 1
)
SELECT symbol, quote_date, coalesce(incoming.quote, CASE WHEN NOT isnan(kept.quote) THEN kept.quote END) AS quote,
       CASE WHEN kept.symbol IS NULL THEN 'inserted' WHEN incoming.symbol IS NULL THEN 'kept' ELSE 'replaced' END
           AS origin
FROM newest_quotes AS kept FULL JOIN incoming USING (symbol, quote_date)"""
