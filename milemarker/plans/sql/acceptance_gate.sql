-- uses: touches
WITH rules(rule, violations) AS (
    SELECT 'unique_user_id', count(*) - count(DISTINCT user_id) FROM app_users
    UNION ALL SELECT 'unique_vehicle_owner', count(*) - count(DISTINCT user_id) FROM vehicles
    UNION ALL
    SELECT 'event_user_known', count(*) FROM app_events ANTI JOIN app_users USING (user_id)
    UNION ALL
    SELECT 'touch_user_known', count(*) FROM touchpoints ANTI JOIN app_users USING (user_id)
    UNION ALL
    SELECT 'order_user_known', count(*) FROM app_orders ANTI JOIN app_users USING (user_id)
    UNION ALL
    SELECT 'order_touch_known', count(*)
    FROM app_orders ANTI JOIN touches ON touchpoint_id = attributed_touchpoint_id
    UNION ALL
    SELECT 'event_after_registration', count(*)
    FROM app_events JOIN app_users USING (user_id)
    WHERE event_timestamp < register_date
    UNION ALL
    SELECT 'order_after_touch', count(*)
    FROM app_orders JOIN touches ON touchpoint_id = attributed_touchpoint_id
    WHERE order_timestamp < touchpoint_time
    UNION ALL
    SELECT 'money_non_negative', count(*)
    FROM app_orders
    WHERE gross_revenue < 0 OR unit_cost < 0 OR gross_margin < 0
    UNION ALL
    SELECT 'variant_shares',
        if(avg((variant = 'control')::INT) NOT BETWEEN 0.36 AND 0.5, 1, 0)
        + if(avg((variant = 'treatment')::INT) NOT BETWEEN 0.36 AND 0.5, 1, 0)
        + if(avg((variant = 'holdout')::INT) NOT BETWEEN 0.08 AND 0.2, 1, 0)
    FROM experiment_assignments
    UNION ALL
    SELECT 'minimum_volume',
        (SELECT count(*) <= 500 FROM touchpoints)::INT
        + (SELECT count(*) <= 3000 FROM app_events)::INT
        + (SELECT count(*) <= 80 FROM app_orders)::INT
)
SELECT *, violations = 0 AS passed FROM rules
