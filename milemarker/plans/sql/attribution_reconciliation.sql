-- uses: paid_orders, touches, touch_paths
SELECT
    recorded.channel AS recorded_channel,
    closing.channel AS last_touch_channel,
    count(*) AS orders,
    count(*) FILTER (recorded.touchpoint_id = closing.touchpoint_id) AS same_touch_orders,
    sum(paid_orders.gross_revenue)::DOUBLE AS gross_revenue
FROM paid_orders
LEFT JOIN touches recorded ON recorded.touchpoint_id = attributed_touchpoint_id
LEFT JOIN (FROM touch_paths WHERE rn_last = 1) closing USING (order_id)
GROUP BY ALL
