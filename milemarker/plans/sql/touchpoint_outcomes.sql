-- uses: touches, paid_orders
SELECT
    touchpoint_id,
    user_id,
    channel,
    touchpoint_status,
    EXISTS (
        FROM app_events WHERE touchpoint_id = t.touchpoint_id AND event_name = 'content_click'
    )::INT AS clicked,
    EXISTS (
        FROM app_events WHERE touchpoint_id = t.touchpoint_id AND event_name = 'purchase_intent'
    )::INT AS intent,
    EXISTS (FROM paid_orders WHERE attributed_touchpoint_id = t.touchpoint_id)::INT AS paid,
    (
        SELECT coalesce(sum(gross_revenue), 0)::DOUBLE
        FROM paid_orders WHERE attributed_touchpoint_id = t.touchpoint_id
    ) AS paid_revenue
FROM touches t
