-- Every stored reference to another table, and whether its parent is missing.
-- uses: table_keys
WITH stored(table_name, column_name, row_id, value, parent) AS (
    SELECT 'vehicles', 'user_id', vehicle_id, user_id, 'app_users' FROM vehicles
    UNION ALL SELECT 'touchpoints', 'user_id', touchpoint_id, user_id, 'app_users' FROM touchpoints
    UNION ALL SELECT 'touchpoints', 'campaign_id', touchpoint_id, campaign_id, 'campaigns'
    FROM touchpoints
    UNION ALL SELECT 'app_events', 'user_id', event_id, user_id, 'app_users' FROM app_events
    UNION ALL SELECT 'app_events', 'vehicle_id', event_id, vehicle_id, 'vehicles' FROM app_events
    UNION ALL SELECT 'app_events', 'touchpoint_id', event_id, touchpoint_id, 'touchpoints'
    FROM app_events
    UNION ALL SELECT 'app_orders', 'user_id', order_id, user_id, 'app_users' FROM app_orders
    UNION ALL SELECT 'app_orders', 'product_id', order_id, product_id, 'products' FROM app_orders
    UNION ALL
    SELECT 'app_orders', 'attributed_touchpoint_id', order_id, attributed_touchpoint_id,
        'touchpoints'
    FROM app_orders
    UNION ALL SELECT 'subscriptions', 'user_id', subscription_id, user_id, 'app_users'
    FROM subscriptions
    UNION ALL SELECT 'subscriptions', 'product_id', subscription_id, product_id, 'products'
    FROM subscriptions
    UNION ALL
    SELECT 'call_center_contacts', 'touchpoint_id', contact_id, touchpoint_id, 'touchpoints'
    FROM call_center_contacts
    UNION ALL SELECT 'dealer_leads', 'touchpoint_id', lead_id, touchpoint_id, 'touchpoints'
    FROM dealer_leads
    UNION ALL SELECT 'dealer_leads', 'converted_order_id', lead_id, converted_order_id, 'app_orders'
    FROM dealer_leads
)
SELECT *, NOT EXISTS (FROM table_keys k WHERE k.table_name = parent AND k.key = value) AS broken
FROM stored
