WITH tallies(check_name, checked_rows, failed_rows) AS (
    SELECT 'touchpoints.row_count', count(*), (count(*) <= 500)::BIGINT FROM touchpoints
    UNION ALL SELECT 'app_events.row_count', count(*), (count(*) <= 3000)::BIGINT FROM app_events
    UNION ALL SELECT 'app_orders.row_count', count(*), (count(*) <= 80)::BIGINT FROM app_orders
)
SELECT
    check_name,
    if(failed_rows = 0, 'pass', 'warn') AS check_status,
    checked_rows,
    failed_rows,
    coalesce(round(1e6 * failed_rows / nullif(checked_rows, 0)) / 1e6, 0) AS fail_rate
FROM tallies
