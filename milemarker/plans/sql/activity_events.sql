-- The events that make a registered user active.
-- uses: owner_events
SELECT * FROM owner_events
WHERE event_name IN ('app_login', 'feature_use', 'content_click', 'purchase_intent', 'order_create')
