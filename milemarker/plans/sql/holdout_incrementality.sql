-- uses: assigned_orders, touches
WITH purchases AS (
    SELECT user_id, 1 AS buyers, sum(gross_revenue) AS revenue, sum(gross_margin) AS margin
    FROM assigned_orders
    WHERE day_offset BETWEEN 0 AND 30
    GROUP BY user_id
),
contacts AS (
    SELECT user_id, sum(touchpoint_cost) AS cost
    FROM touches JOIN experiment_assignments USING (user_id)
    WHERE touchpoint_time BETWEEN assigned_at AND assigned_at + 30
    GROUP BY user_id
),
means AS (
    SELECT
        variant,
        count(*) AS users,
        avg(coalesce(buyers, 0)) AS buyers,
        avg(coalesce(revenue, 0)) AS revenue,
        avg(coalesce(margin, 0)) AS margin,
        avg(coalesce(cost, 0)) AS cost
    FROM experiment_assignments
    LEFT JOIN purchases USING (user_id)
    LEFT JOIN contacts USING (user_id)
    GROUP BY variant
)
SELECT
    arm.variant,
    arm.users AS assigned_users,
    arm.users * (arm.buyers - holdout.buyers) AS incremental_buyers,
    arm.users * (arm.revenue - holdout.revenue) AS incremental_revenue,
    arm.users * (arm.margin - holdout.margin) AS incremental_margin,
    arm.users * (arm.cost - holdout.cost) AS incremental_cost,
    if(incremental_cost > 0, incremental_revenue / incremental_cost - 1, NULL) AS incremental_roi
FROM means arm LEFT JOIN means holdout ON holdout.variant = 'holdout'
WHERE arm.variant <> 'holdout'
