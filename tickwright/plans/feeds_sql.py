"""DuckDB SQL equivalents of the queries in `plans.feeds`."""

from tickwright.plans.common_sql import (
    JSON_NUMBER_TYPES,
    TRIMMED_LINE,
    parse_epoch_millis_sql,
    parse_number_sql,
)

_FEED_LINES = f"""(
    SELECT *, split_part(file_path, '/', 1) AS ticker, split_part(file_path, '/', 2) AS feed, {TRIMMED_LINE} AS line,
           string_split(line, ',') AS parts, {parse_epoch_millis_sql("parts[1]")} AS ts,
           row_number() OVER (PARTITION BY file_path ORDER BY line_id) AS line_no
    FROM feed_lines WHERE len(string_split(file_path, '/')) = 2
)"""

# DuckDB's JSON parser accepts trailing commas, NaN and Infinity, which are not valid JSON.
_LAX_JSON = r"(?i),\s*\]|[,\[]\s*-?(nan|inf)"

_CHECKED_LINES = f"""(
    SELECT *, TRY_CAST(array_to_string(parts[3:], ',') AS JSON) AS listed,
           coalesce(ts IS NOT NULL AND CASE
               WHEN feed = 'AVG_LEVERAGE' THEN json_type(listed) = 'ARRAY' AND NOT regexp_matches(listed, '{_LAX_JSON}')
                   AND len(list_filter(json_type(listed, '$[*]'), lambda t: t NOT IN {JSON_NUMBER_TYPES})) = 0
               ELSE len(parts) = field_count END, false) AS is_record
    FROM {_FEED_LINES}
    JOIN (VALUES ('AVG_LEVERAGE', 3), ('ORDER_DIVERGENCE', 5), ('RETURN_DIVERGENCE', 3), ('MONTHLY_DIVERGENCE', 3),
                 ('DAILY_FIXED_DIVERGENCE', 2), ('DAILY_REAL_DIVERGENCE', 2)) AS layouts(feed, field_count) USING (feed)
    WHERE ticker <> ''
)"""


def _feed_records_sql(feed: str) -> str:
    return f"(SELECT * FROM {_CHECKED_LINES} WHERE feed = '{feed}' AND is_record)"


_ARCHIVE = rf"""(
    SELECT *, string_split(file_path, '/') AS path, path[1] AS ticker, path[3] AS archive_month,
           string_split({TRIMMED_LINE}, ',') AS parts, {parse_epoch_millis_sql("parts[1]")} AS ts, {parse_number_sql("parts[2]")} AS quote
    FROM feed_lines
    WHERE regexp_full_match(file_path, '[^/]+/quotes/\d{{4}}-\d\d/[^/]+_\d{{4}}-\d\d-\d\d\.csv\.gz')
      AND left(path[4], -18) = ticker || '.4.1' AND len(parts) = 2 AND ts IS NOT NULL AND quote IS NOT NULL
)"""

LOAD_QUOTE_ARCHIVE = f"SELECT ticker, archive_month, ts, quote FROM {_ARCHIVE}"

QUOTE_CANDLES = f"""
SELECT ticker, resolution, time_bucket(CAST(length AS INTERVAL), quotes.ts) AS ts,
       first(quote ORDER BY quotes.ts, file_path, line_id) AS open, max(quote) AS high, min(quote) AS low,
       last(quote ORDER BY quotes.ts, file_path, line_id) AS close
FROM {_ARCHIVE} AS quotes,
     (VALUES ('1m', '1 minute'), ('5m', '5 minutes'), ('15m', '15 minutes'), ('30m', '30 minutes'), ('1h', '1 hour'),
             ('4h', '4 hours'), ('1d', '1 day'), ('1w', '7 days'), ('1mn', '1 month')) AS sizes(resolution, length)
GROUP BY 1, 2, 3"""

LOAD_ANALYTICS_FEEDS = f"""
SELECT ticker, feed, count(*) FILTER (is_record) AS records, count(*) FILTER (coalesce(line, '') = '') AS blank_lines,
       count(*) FILTER (line <> '' AND NOT is_record) AS rejected_lines,
       min(ts) FILTER (is_record) AS first_ts, max(ts) FILTER (is_record) AS last_ts
FROM {_CHECKED_LINES} GROUP BY 1, 2"""

PARSE_NESTED_RECORDS = rf"""
WITH cut AS (
    SELECT *, regexp_extract(line, '(?s)^([^\[]*)(\[.*\])(.*)$', ['head', 'list', 'tail']) AS piece,
           replace(piece['list'], '''', '"') AS list_text, TRY_CAST(list_text AS JSON) AS listed,
           json_type(listed, '$[*]') AS outer_types, json_type(listed, '$[*][*]') AS inner_types,
           right(piece['head'], 1) IN ('', ',') AND left(piece['tail'], 1) IN ('', ',') AND listed IS NOT NULL
               AND NOT regexp_matches(regexp_replace(list_text, '"[^"]*"', '0', 'g'), '{_LAX_JSON}')
               AND NOT list_contains(outer_types, 'OBJECT')
               AND NOT list_has_any(inner_types, ['OBJECT', 'ARRAY']) AS is_sound
    FROM {_FEED_LINES} WHERE line <> ''
)
SELECT file_path, line_no,
       CASE WHEN NOT contains(line, '[') THEN parts
            WHEN is_sound
            THEN string_split(piece['head'], ',')[:-2] || [list_text] || string_split(piece['tail'], ',')[2:]
       END AS fields,
       CASE WHEN is_sound THEN CAST(len(list_filter(outer_types, lambda t: t <> 'ARRAY')) + len(inner_types) AS INT)
       END AS list_values
FROM cut"""

RELATIVE_VOLATILITY = f"""
SELECT ticker, ts, CASE WHEN regexp_full_match(parts[2], '[0-9]{{1,9}}') THEN CAST(parts[2] AS INT) END AS periods,
       CAST(listed ->> '$[#-1]' AS DOUBLE) AS relative_volatility
FROM {_feed_records_sql("AVG_LEVERAGE")}"""

REPLICATED_ORDERS = f"""(
    SELECT ticker, ts, parts[2] AS instrument, {parse_number_sql("parts[3]")} AS usd_volume, {parse_number_sql("parts[4]")} AS latency,
           {parse_number_sql("parts[5]")} AS divergence
    FROM {_feed_records_sql("ORDER_DIVERGENCE")} WHERE instrument <> ''
)"""

ORDER_DIVERGENCE = f"""
SELECT * FROM {REPLICATED_ORDERS} WHERE usd_volume IS NOT NULL AND latency IS NOT NULL AND divergence IS NOT NULL"""

EXECUTION_QUALITY_REPORT = f"""
SELECT *,
       CAST(row_number() OVER (PARTITION BY ticker ORDER BY round(median_latency, 6) NULLS LAST, instrument) AS INT)
           AS latency_place,
       CAST(row_number() OVER (PARTITION BY ticker ORDER BY round(median_divergence, 6) NULLS LAST, instrument) AS INT)
           AS divergence_place
FROM (
    SELECT ticker, instrument, count(*) AS order_count, median(latency) AS median_latency,
           median(divergence) AS median_divergence
    FROM {REPLICATED_ORDERS} GROUP BY 1, 2
)"""

RETURN_DIVERGENCE = f"""
SELECT ticker, ts, {parse_number_sql("parts[2]")} AS quote, {parse_number_sql("parts[3]")} AS quote_after_avg_divergence
FROM {_feed_records_sql("RETURN_DIVERGENCE")}"""

MONTHLY_DIVERGENCE = f"""
SELECT ticker, ts, {parse_number_sql("parts[2]")} AS average_divergence, {parse_number_sql("parts[3]")} AS monthly_divergence
FROM {_feed_records_sql("MONTHLY_DIVERGENCE")}"""

DAILY_FIXED_DIVERGENCE = f"""
SELECT ticker, ts, {parse_number_sql("parts[2]")} AS profit_difference FROM {_feed_records_sql("DAILY_FIXED_DIVERGENCE")}"""

DAILY_REAL_DIVERGENCE = f"""
SELECT ticker, ts, {parse_number_sql("parts[2]")} AS profit_difference FROM {_feed_records_sql("DAILY_REAL_DIVERGENCE")}"""


def _latest_differences_sql(feed: str, alias: str) -> str:
    return f"""(
    SELECT ticker, ts, {parse_number_sql("parts[2]")} AS {alias} FROM {_feed_records_sql(feed)}
    QUALIFY row_number() OVER (PARTITION BY ticker, ts ORDER BY line_id DESC) = 1
)"""


DAILY_DIVERGENCE = f"""
SELECT ticker, ts, fixed_difference, real_difference
FROM {_latest_differences_sql("DAILY_FIXED_DIVERGENCE", "fixed_difference")}
FULL JOIN {_latest_differences_sql("DAILY_REAL_DIVERGENCE", "real_difference")} USING (ticker, ts)"""
