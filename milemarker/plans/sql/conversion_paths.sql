-- uses: paid_orders, touch_paths
WITH steps AS (
    SELECT *, lag(channel) OVER (PARTITION BY order_id ORDER BY rn_first) AS previous
    FROM touch_paths
),
paths AS (
    SELECT
        order_id,
        string_agg(channel, ' > ' ORDER BY rn_first)
            FILTER (channel IS DISTINCT FROM previous) AS path,
        count(*) AS touches,
        min(touchpoint_time) AS opened_on
    FROM steps
    GROUP BY order_id
)
SELECT
    path,
    count(*) AS orders,
    count(DISTINCT user_id) AS buyers,
    sum(gross_revenue)::DOUBLE AS gross_revenue,
    avg(touches) AS avg_touches,
    avg(order_timestamp - opened_on) AS avg_days_to_order
FROM paths JOIN paid_orders USING (order_id)
GROUP BY path
