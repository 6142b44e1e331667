-- Which acquisition channels and city tiers bring owners who pay?
WITH paid_orders AS (
    SELECT DISTINCT order_id, user_id, gross_revenue
    FROM app_orders
    WHERE order_status = 'paid'
),

spend AS (
    SELECT user_id, sum(gross_revenue) AS revenue
    FROM paid_orders
    GROUP BY user_id
)

SELECT
    acquisition_channel,
    city_tier,
    count(*) AS users,
    count(revenue) AS buyers,
    CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS paid_revenue
FROM app_users
LEFT JOIN spend USING (user_id)
GROUP BY acquisition_channel, city_tier
ORDER BY paid_revenue DESC, acquisition_channel NULLS FIRST, city_tier NULLS FIRST
