-- uses: links
WITH tallies(check_name, checked_rows, failed_rows) AS (
    SELECT table_name || '.' || column_name, count(value), count(value) FILTER (broken)
    FROM links
    GROUP BY ALL
)
SELECT
    check_name,
    if(failed_rows = 0, 'pass', 'warn') AS check_status,
    checked_rows,
    failed_rows,
    coalesce(round(1e6 * failed_rows / nullif(checked_rows, 0)) / 1e6, 0) AS fail_rate
FROM tallies
