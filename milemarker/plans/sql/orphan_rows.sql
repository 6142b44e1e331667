-- uses: links
SELECT DISTINCT table_name, column_name, row_id, value AS missing_value
FROM links
WHERE broken
    AND value IS NOT NULL
    AND table_name IN ('app_events', 'touchpoints', 'app_orders')
    AND column_name IN ('user_id', 'attributed_touchpoint_id')
