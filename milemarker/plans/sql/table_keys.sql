-- The key of every stored row of every table.
SELECT 'app_users' AS table_name, 'user_id' AS key_column, user_id AS key FROM app_users
UNION ALL SELECT 'vehicles', 'vehicle_id', vehicle_id FROM vehicles
UNION ALL SELECT 'user_features', 'user_id', user_id FROM user_features
UNION ALL SELECT 'experiment_assignments', 'user_id', user_id FROM experiment_assignments
UNION ALL SELECT 'products', 'product_id', product_id FROM products
UNION ALL SELECT 'campaigns', 'campaign_id', campaign_id FROM campaigns
UNION ALL SELECT 'touchpoints', 'touchpoint_id', touchpoint_id FROM touchpoints
UNION ALL SELECT 'app_events', 'event_id', event_id FROM app_events
UNION ALL SELECT 'app_orders', 'order_id', order_id FROM app_orders
UNION ALL SELECT 'subscriptions', 'subscription_id', subscription_id FROM subscriptions
UNION ALL SELECT 'call_center_contacts', 'contact_id', contact_id FROM call_center_contacts
UNION ALL SELECT 'dealer_leads', 'lead_id', lead_id FROM dealer_leads
