-- uses: assigned_orders
WITH durations AS (
    SELECT
        variant,
        (SELECT max(order_timestamp) FROM app_orders) - assigned_at AS follow_up,
        (
            SELECT min(day_offset) FROM assigned_orders
            WHERE user_id = a.user_id AND day_offset >= 0
        ) AS wait
    FROM experiment_assignments a
),
exits AS (
    SELECT
        variant,
        coalesce(wait, follow_up)::INT AS days_since_assignment,
        sum(count(*)) OVER (PARTITION BY variant ORDER BY days_since_assignment DESC)::BIGINT
            AS at_risk,
        count(wait) AS converted,
        count(*) - count(wait) AS censored
    FROM durations
    WHERE follow_up >= 0
    GROUP BY variant, days_since_assignment
)
SELECT
    *,
    1 - product(1 - converted / at_risk) OVER (PARTITION BY variant ORDER BY days_since_assignment)
        AS cumulative_conversion
FROM exits
