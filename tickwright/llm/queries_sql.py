"""DuckDB SQL for the corpus queries whose results can be fully expressed in SQL."""

QUALITY_VERDICTS = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed_words AS (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n FROM docs),
windows AS (
    SELECT row_no, place, n, concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w,
                                       lead(word, 4) OVER w) AS passage
    FROM placed_words WINDOW w AS (PARTITION BY row_no ORDER BY place)),
repeated_windows AS (
    SELECT row_no, place FROM windows WHERE place + 5 <= n QUALIFY count(*) OVER (PARTITION BY row_no, passage) > 1),
repeats AS (
    SELECT row_no, count(DISTINCT covered) AS n_repeat_words
    FROM (SELECT row_no, unnest(range(place, place + 5)) AS covered FROM repeated_windows) GROUP BY row_no),
lines AS (
    SELECT *, trim(regexp_replace(regexp_replace(lower(line), '[0-9]+', '0', 'g'), '[\x20\x09-\x0D]+', ' ', 'g'), ' ')
              AS normalised
    FROM (SELECT row_no, source, md5(body) AS content, unnest(string_split(body, chr(10))) AS line FROM docs)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')),
judged_lines AS (
    SELECT row_no, line, count(DISTINCT content) OVER (PARTITION BY source, normalised)
           > greatest(4, least(1000, 0.005 * count(DISTINCT content) OVER (PARTITION BY source))) AS is_removed
    FROM lines),
line_counts AS (
    SELECT row_no, count(*) - count(DISTINCT line) AS n_dup_lines, count(*) FILTER (is_removed) AS n_lines_removed,
           sum(length(line) + 1) FILTER (is_removed) AS lost
    FROM judged_lines GROUP BY row_no),
counted AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(n_dup_lines, 0) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words, coalesce(n_lines_removed, 0) AS n_lines_removed,
           coalesce(length(body) - lost < greatest(40, 0.25 * length(body)), false) AS depleted
    FROM docs LEFT JOIN repeats USING (row_no) LEFT JOIN line_counts USING (row_no))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed AND NOT depleted AS kept, n_lines_removed
FROM counted
"""
