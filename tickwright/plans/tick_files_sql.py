"""DuckDB SQL for the results of `plans.tick_files`."""

from tickwright.plans.common_sql import (
    TRIMMED_LINE,
    parse_epoch_millis_sql,
    is_market_open_sql,
    parse_number_sql,
)
from tickwright.plans.ticks_sql import MAJORS_FILTER, minute_and_hour_bars_sql


def _file_lines_sql(
    separator: str, hour_format: str, extension: str, timestamp_sql: str
) -> str:
    """Build a subquery that parses tick lines from files whose paths match the symbol, side, date and hour pattern."""
    return f"""(
    WITH named AS (
        SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY line_id) AS line_no,
               split_part(file_path, '/', 1) AS symbol, substr(file_path, 2 * length(symbol) + 3) AS tail,
               left(tail, 3) AS side, TRY_CAST(substr(tail, 5, 10) AS DATE) AS file_date,
               TRY_CAST(split_part(substr(tail, 16), '.', 1) AS INT) AS file_hour,
               string_split({TRIMMED_LINE}, ',') AS fields
        FROM tick_lines
    )
    SELECT *, {timestamp_sql} AS ts, {parse_number_sql("fields[2]")} AS price, {parse_number_sql("fields[3]")} AS size,
           file_date + to_hours(file_hour) AS hour_start,
           ts IS NOT NULL AND price IS NOT NULL AND size IS NOT NULL AND len(fields) = 3 AS is_valid
    FROM named
    WHERE symbol <> '' AND side IN ('BID', 'ASK') AND year(file_date) > 0 AND file_hour BETWEEN 0 AND 23
      AND file_path = symbol || '/' || symbol || '{separator}' || side || '{separator}' || file_date || '{separator}'
          || printf('{hour_format}', file_hour) || '{extension}'
)"""


_ISO_TIME = r"""
CASE WHEN regexp_full_match(fields[1], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{6})?\+00:00')
     THEN TRY_CAST(left(fields[1], -6) AS TIMESTAMP) END"""

LOG_LINES = _file_lines_sql("_", "%02d", ".log.gz", parse_epoch_millis_sql("fields[1]"))
CSV_LINES = _file_lines_sql("-", "%d", ".csv", _ISO_TIME)

INGEST_TICKS = f"""
WITH stored AS (SELECT symbol, hour_start FROM {CSV_LINES} GROUP BY ALL HAVING count(DISTINCT side) = 2)
SELECT symbol, side, file_date, file_hour, line_no, ts, price, size
FROM {LOG_LINES} ANTI JOIN stored USING (symbol, hour_start)
WHERE is_valid AND {MAJORS_FILTER} AND {is_market_open_sql("hour_start")}
  AND file_date BETWEEN DATE '2021-05-21' AND DATE '2021-06-21'"""

SCAN_TICK_LOGS = f"""
SELECT file_path, line_no, symbol, side, is_valid, CASE WHEN is_valid THEN ts END AS ts,
       CASE WHEN is_valid THEN price END AS price, CASE WHEN is_valid THEN size END AS size
FROM {LOG_LINES} WHERE strlen(line_text) > 9"""

SCAN_TICK_CSV = f"SELECT symbol, side, file_date, file_hour, ts, price, size FROM {CSV_LINES} WHERE is_valid"

UNION_BATCHES = f"""
SELECT 'log' AS delivery, symbol, side, ts, price, size FROM {LOG_LINES} WHERE is_valid
UNION ALL SELECT 'csv', symbol, side, ts, price, size FROM {CSV_LINES} WHERE is_valid"""

SELECT_TICK_FILES = f"""
WITH files AS (
    SELECT file_path, symbol, side, file_date, file_hour, count(*) AS line_count
    FROM (SELECT * FROM {LOG_LINES} UNION ALL SELECT * FROM {CSV_LINES}) GROUP BY ALL
)
SELECT 'all' AS request, * FROM files
UNION ALL SELECT 'month', * FROM files WHERE strftime(file_date, '%Y-%m') = '2021-05'
UNION ALL SELECT 'hour', * FROM files WHERE strftime(file_date, '%Y-%m') = '2021-06' AND file_hour = 2"""

TICK_CSV_TO_BARS = minute_and_hour_bars_sql(
    f"(SELECT *, row_number() OVER (ORDER BY file_path, line_id) AS seq FROM {CSV_LINES} WHERE is_valid)"
)
