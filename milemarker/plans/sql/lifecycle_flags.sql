-- uses: owner_events
WITH milestones AS (
    SELECT user_id, 'login' AS milestone FROM owner_events
    WHERE event_name = 'app_login' AND day_offset BETWEEN 0 AND 7
    UNION SELECT user_id, 'feature' FROM owner_events
    WHERE event_name = 'feature_use' AND day_offset BETWEEN 0 AND 30
    UNION SELECT user_id, 'reached' FROM touchpoints WHERE touchpoint_status = 'delivered'
    UNION SELECT user_id, 'intent' FROM app_events WHERE event_name = 'purchase_intent'
    UNION SELECT user_id, 'placed' FROM app_orders WHERE order_status IN ('paid', 'refunded')
    UNION SELECT user_id, 'paid' FROM app_orders WHERE order_status = 'paid'
    UNION SELECT user_id, 'renewal' FROM subscriptions
    WHERE subscription_status = 'active' AND renewal_window IN ('due_soon', 'renewal_due')
)
SELECT
    user_id,
    (count(*) FILTER (milestone = 'login'))::INT AS d7_login,
    (count(*) FILTER (milestone = 'feature'))::INT AS d30_core_feature,
    (count(*) FILTER (milestone = 'reached'))::INT AS reached_by_campaign,
    (count(*) FILTER (milestone = 'intent'))::INT AS purchase_intent,
    (count(*) FILTER (milestone = 'placed'))::INT AS placed_order,
    (count(*) FILTER (milestone = 'paid'))::INT AS paid_order,
    (count(*) FILTER (milestone = 'renewal'))::INT AS renewal_base
FROM app_users LEFT JOIN milestones USING (user_id)
GROUP BY user_id
