-- uses: table_keys
WITH tallies(check_name, checked_rows, failed_rows) AS (
    SELECT table_name || '.' || key_column, count(*), count(*) - count(DISTINCT key)
    FROM (FROM table_keys UNION ALL SELECT 'vehicles', 'user_id', user_id FROM vehicles)
    GROUP BY ALL
)
SELECT
    check_name,
    if(failed_rows = 0, 'pass', 'warn') AS check_status,
    checked_rows,
    failed_rows,
    coalesce(round(1e6 * failed_rows / nullif(checked_rows, 0)) / 1e6, 0) AS fail_rate
FROM tallies
