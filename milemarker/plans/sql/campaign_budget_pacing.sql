-- uses: touches, paid_orders
WITH days AS (
    SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS pacing_date
    FROM (SELECT campaign_id, start_date, end_date, budget FROM campaigns)
),
bookings AS (
    SELECT campaign_id, touchpoint_time AS day, sum(touchpoint_cost) AS cost
    FROM touches GROUP BY ALL
    UNION ALL BY NAME
    SELECT campaign_id, order_timestamp AS day, sum(gross_revenue) AS revenue
    FROM paid_orders GROUP BY ALL
)
SELECT
    days.campaign_id,
    pacing_date,
    coalesce(sum(cost) FILTER (day = pacing_date), 0)::DOUBLE AS spend,
    coalesce(sum(revenue) FILTER (day = pacing_date), 0)::DOUBLE AS paid_revenue,
    coalesce(sum(cost), 0)::DOUBLE AS cumulative_spend,
    coalesce(sum(revenue), 0)::DOUBLE AS cumulative_revenue,
    budget * (pacing_date - start_date + 1) / (end_date - start_date + 1) AS planned_spend,
    coalesce(sum(cost), 0) > budget AS over_budget
FROM days
LEFT JOIN bookings
    ON bookings.campaign_id = days.campaign_id AND day BETWEEN start_date AND pacing_date
GROUP BY days.campaign_id, pacing_date, start_date, end_date, budget
