-- uses: path_weights, paid_orders
WITH pathless AS (
    SELECT
        lookback_days,
        unnest(['first_touch', 'last_touch', 'linear', 'position_based']) AS attribution_model,
        gross_revenue,
        1 AS weight
    FROM (SELECT *, unnest([7, 30]) AS lookback_days FROM paid_orders)
    ANTI JOIN path_weights USING (lookback_days, order_id)
)
SELECT
    lookback_days,
    attribution_model,
    campaign_id,
    sum(weight) AS attributed_orders,
    sum(weight * gross_revenue) AS attributed_revenue
FROM (FROM path_weights UNION ALL BY NAME FROM pathless)
WHERE lookback_days IS NOT NULL AND weight > 0
GROUP BY ALL
