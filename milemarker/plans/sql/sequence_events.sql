SELECT
    event_id,
    printf('E%08d', row_number() OVER log_order) AS sequence_id,
    user_id,
    event_timestamp,
    event_name
FROM (SELECT DISTINCT * FROM app_events)
WINDOW log_order AS (ORDER BY user_id NULLS LAST, event_timestamp, event_name, event_id)
