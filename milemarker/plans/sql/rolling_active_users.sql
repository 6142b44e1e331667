-- uses: activity_events
WITH visits AS (
    SELECT *, day - lag(day) OVER (PARTITION BY user_id ORDER BY day) AS gap
    FROM (SELECT DISTINCT user_id, event_timestamp AS day FROM activity_events)
),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS activity_date
    FROM visits
)
SELECT
    activity_date,
    count(*) FILTER (day = activity_date) AS active_1d,
    count(DISTINCT user_id) FILTER (day > activity_date - 7) AS active_7d,
    count(DISTINCT user_id) AS active_30d,
    count(*) FILTER (day = activity_date AND gap IS NULL) AS first_time_users,
    count(*) FILTER (day = activity_date AND gap > 30) AS reactivated_users
FROM calendar LEFT JOIN visits ON day BETWEEN activity_date - 29 AND activity_date
GROUP BY activity_date
