-- No term holds a character that JSON escapes or puts between values, so a row's JSON text
-- contains a term exactly when one of its values does.
WITH texts(table_name, text) AS (
    SELECT 'app_users', to_json(t) FROM app_users t
    UNION ALL SELECT 'vehicles', to_json(t) FROM vehicles t
    UNION ALL SELECT 'user_features', to_json(t) FROM user_features t
    UNION ALL SELECT 'experiment_assignments', to_json(t) FROM experiment_assignments t
    UNION ALL SELECT 'products', to_json(t) FROM products t
    UNION ALL SELECT 'campaigns', to_json(t) FROM campaigns t
    UNION ALL SELECT 'touchpoints', to_json(t) FROM touchpoints t
    UNION ALL SELECT 'app_events', to_json(t) FROM app_events t
    UNION ALL SELECT 'app_orders', to_json(t) FROM app_orders t
    UNION ALL SELECT 'subscriptions', to_json(t) FROM subscriptions t
    UNION ALL SELECT 'call_center_contacts', to_json(t) FROM call_center_contacts t
    UNION ALL SELECT 'dealer_leads', to_json(t) FROM dealer_leads t
),
tallies(table_name, term, checked_rows, failed_rows) AS (
    SELECT table_name, term, count(*), count(*) FILTER (contains(text::VARCHAR, term))
    FROM (SELECT *, unnest(['ZQ-INTERNAL', 'frame_no=', '内部专用']) AS term FROM texts)
    GROUP BY ALL
)
SELECT
    table_name,
    term,
    if(failed_rows = 0, 'pass', 'warn') AS check_status,
    checked_rows,
    failed_rows,
    coalesce(round(1e6 * failed_rows / nullif(checked_rows, 0)) / 1e6, 0) AS fail_rate
FROM tallies
