WITH days AS (
    SELECT
        user_id,
        register_date,
        register_date + unnest(range(last_day - register_date + 1))::INT AS d
    FROM app_users, (SELECT max(register_date) AS last_day FROM app_users)
),
due AS (
    SELECT DISTINCT user_id, d
    FROM days JOIN subscriptions USING (user_id)
    WHERE start_date <= d
    GROUP BY user_id, d, product_id
    HAVING max(expiry_date) - d BETWEEN 0 AND 60
),
staged AS (
    SELECT
        user_id,
        d,
        CASE
            WHEN EXISTS (
                FROM vehicles WHERE user_id = x.user_id AND x.d - purchase_date BETWEEN 0 AND 90
            ) THEN 'new_owner'
            WHEN EXISTS (FROM due WHERE user_id = x.user_id AND d = x.d) THEN 'renewal_due'
            WHEN d - register_date >= 30 AND (
                SELECT count(DISTINCT event_id) FROM app_events
                WHERE user_id = x.user_id
                    AND event_name = 'app_login'
                    AND x.d - event_timestamp BETWEEN 0 AND 29
            ) <= 1 THEN 'dormant'
            ELSE 'active_owner'
        END AS stage
    FROM days x
),
runs AS (
    SELECT user_id, min(d) AS valid_from, max(d) AS valid_to, stage
    FROM (
        SELECT *, d - (row_number() OVER (PARTITION BY user_id, stage ORDER BY d))::INT AS run
        FROM staged
    )
    GROUP BY user_id, stage, run
)
SELECT *, lag(stage) OVER (PARTITION BY user_id ORDER BY valid_from) AS previous_stage
FROM runs
