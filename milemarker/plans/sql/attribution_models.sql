-- uses: path_weights
WITH credit AS (
    SELECT
        attribution_model,
        channel,
        fsum(weight * gross_revenue) AS revenue,
        fsum(weight) AS orders,
        count(*) AS pairs
    FROM path_weights
    WHERE lookback_days IS NULL
    GROUP BY ALL
)
SELECT
    attribution_model,
    channel,
    round(revenue::DECIMAL(28, 7), 2)::DOUBLE AS attributed_revenue,
    round(orders::DECIMAL(28, 7), 2)::DOUBLE AS attributed_orders,
    round((revenue / pairs)::DECIMAL(28, 7), 2)::DOUBLE AS avg_revenue_credit
FROM credit
WHERE attributed_revenue > 0
ORDER BY attribution_model, attributed_revenue DESC, channel
