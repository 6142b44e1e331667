-- uses: touches
WITH screened AS (
    SELECT DISTINCT
        order_id,
        concat_ws(
            ',',
            if(o.user_id NOT IN (SELECT user_id FROM app_users), 'unknown_user', NULL),
            if(o.product_id NOT IN (SELECT product_id FROM products), 'unknown_product', NULL),
            if(attributed_touchpoint_id NOTNULL AND touchpoint_time ISNULL, 'invalid_touch', NULL),
            if(order_timestamp < touchpoint_time, 'before_touch', NULL),
            if(gross_revenue < 0 OR unit_cost < 0, 'negative_amount', NULL)
        ) AS failed
    FROM app_orders o LEFT JOIN touches ON touchpoint_id = attributed_touchpoint_id
)
SELECT
    order_id,
    if(failed = '', 'accepted', 'quarantined') AS destination,
    nullif(failed, '') AS reasons
FROM screened
