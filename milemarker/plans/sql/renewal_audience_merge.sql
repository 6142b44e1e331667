WITH expiries AS (
    SELECT
        user_id,
        product_id,
        days_ago,
        (SELECT max(start_date) FROM subscriptions) - days_ago AS as_of,
        start_date,
        expiry_date
    FROM (SELECT *, unnest([30, 0]) AS days_ago FROM subscriptions)
),
audiences AS (
    SELECT user_id, product_id, days_ago, max(expiry_date) AS expires
    FROM expiries JOIN app_users USING (user_id)
    WHERE start_date <= as_of
        AND marketing_consent IS DISTINCT FROM 'opt_out'
        AND NOT EXISTS (
            FROM app_events
            WHERE user_id = expiries.user_id
                AND event_name = 'push_unsubscribe'
                AND event_timestamp <= as_of
        )
    GROUP BY user_id, product_id, days_ago, as_of
    HAVING expires BETWEEN as_of AND as_of + 60
),
pairs AS (
    SELECT
        user_id,
        product_id,
        max(expires) FILTER (days_ago = 30) AS old_expiry_date,
        max(expires) FILTER (days_ago = 0) AS new_expiry_date
    FROM audiences
    GROUP BY ALL
)
SELECT
    user_id,
    product_id,
    CASE
        WHEN old_expiry_date = new_expiry_date THEN 'keep'
        WHEN old_expiry_date <> new_expiry_date THEN 'update'
        WHEN old_expiry_date IS NULL THEN 'insert'
        ELSE 'delete'
    END AS action,
    old_expiry_date,
    new_expiry_date
FROM pairs
