-- uses: assigned_orders, conversion_label
SELECT
    user_id,
    variant,
    EXISTS (
        FROM touchpoints WHERE user_id = a.user_id AND touchpoint_status = 'delivered'
    )::INT AS reached,
    EXISTS (
        FROM app_events
        WHERE user_id = a.user_id
            AND event_name = 'purchase_intent'
            AND event_timestamp BETWEEN assigned_at AND assigned_at + 14
    )::INT AS intent_14d,
    converted_next_30d AS paid_order_30d,
    (
        SELECT coalesce(sum(gross_revenue), 0)::DOUBLE
        FROM assigned_orders WHERE user_id = a.user_id AND day_offset BETWEEN 0 AND 30
    ) AS revenue_30d,
    EXISTS (
        FROM subscriptions
        WHERE user_id = a.user_id
            AND auto_renew_flag = 1
            AND renewal_window IN ('renewal_due', 'new_purchase')
    )::INT AS auto_renew_enabled,
    EXISTS (
        FROM app_events WHERE user_id = a.user_id AND event_name = 'push_unsubscribe'
    )::INT AS push_unsubscribed
FROM experiment_assignments a JOIN conversion_label USING (user_id)
