-- uses: events_in_window, cohort_sizes
WITH cells AS (
    SELECT
        strftime(event_timestamp - day_offset, '%Y-%m') AS cohort_month,
        ['W1_D0_6', 'W2_D7_13', 'W3_D14_20', 'W4_D21_30'][least(day_offset // 7, 3) + 1]
            AS activity_window,
        count(DISTINCT user_id) AS active_users
    FROM events_in_window
    GROUP BY ALL
)
SELECT
    cohort_month,
    activity_window,
    cohort_users,
    active_users,
    round(1e4 * active_users / cohort_users) / 1e4 AS retention_rate,
    round(1e4 * active_users / arg_min(active_users, activity_window) OVER cohort) / 1e4
        AS indexed_to_w1
FROM cells JOIN cohort_sizes USING (cohort_month)
WINDOW cohort AS (PARTITION BY cohort_month)
ORDER BY cohort_month, activity_window
