-- uses: paid_orders, touches
WITH bookings AS (
    SELECT user_id, order_timestamp AS day, gross_revenue, gross_margin FROM paid_orders
    UNION ALL BY NAME
    SELECT user_id, touchpoint_time AS day, touchpoint_cost FROM touches
),
user_months AS (
    SELECT
        user_id,
        register_date,
        unnest(generate_series(
            0, date_diff('month', register_date, (SELECT max(order_timestamp) FROM app_orders))
        ))::INT AS month_index
    FROM app_users
),
months AS (
    SELECT
        strftime(register_date, '%Y-%m') AS cohort_month,
        month_index,
        count(DISTINCT u.user_id) AS cohort_users,
        coalesce(sum(gross_revenue), 0)::DOUBLE AS gross_revenue,
        coalesce(sum(gross_margin), 0)::DOUBLE AS gross_margin,
        coalesce(sum(touchpoint_cost), 0)::DOUBLE AS touchpoint_cost
    FROM user_months u
    LEFT JOIN bookings b
        ON b.user_id = u.user_id AND date_diff('month', register_date, day) = month_index
    GROUP BY ALL
)
SELECT
    *,
    sum(gross_margin - touchpoint_cost) OVER (PARTITION BY cohort_month ORDER BY month_index)
        / cohort_users AS cumulative_net_per_user
FROM months
