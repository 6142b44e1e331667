-- uses: journey_touches, paid_orders
WITH RECURSIVE actions AS (
    SELECT
        user_id,
        CASE event_name WHEN 'app_login' THEN 2 WHEN 'feature_use' THEN 3
            WHEN 'purchase_intent' THEN 5 END AS number,
        event_timestamp AS day
    FROM app_events
    UNION ALL SELECT user_id, 4, touchpoint_time FROM journey_touches
    UNION ALL SELECT user_id, 6, order_timestamp FROM paid_orders
),
taken AS (
    SELECT user_id, 1 AS number, register_date AS day, NULL::BIGINT AS wait FROM app_users
    UNION ALL
    SELECT a.user_id, a.number, min(a.day), min(a.day - t.day)
    FROM taken t
    JOIN actions a ON a.user_id = t.user_id AND a.number = t.number + 1 AND a.day >= t.day
    GROUP BY a.user_id, a.number
),
steps AS (
    SELECT unnest([
        '01_registered', '02_login', '03_feature_use', '04_reached', '05_intent', '06_paid'
    ]) AS step
)
SELECT step, count(user_id) AS users, median(wait) AS median_days
FROM steps LEFT JOIN taken ON number = step[:2]::INT
GROUP BY step
