-- uses: paid_orders, journey_touches
SELECT
    order_id,
    touchpoint_id,
    user_id,
    channel,
    touchpoint_time,
    gross_revenue::DOUBLE AS gross_revenue,
    count(*) OVER (path ROWS UNBOUNDED PRECEDING) AS rn_first,
    count(*) OVER (path ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS rn_last,
    count(*) OVER (PARTITION BY order_id) AS touch_count
FROM paid_orders JOIN journey_touches USING (user_id)
WHERE touchpoint_time <= order_timestamp
WINDOW path AS (PARTITION BY order_id ORDER BY touchpoint_time, touchpoint_id)
