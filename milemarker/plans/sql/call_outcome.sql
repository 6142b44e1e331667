SELECT
    contact_id,
    touchpoint_id,
    CASE
        WHEN touchpoint_id IN (
            SELECT attributed_touchpoint_id FROM app_orders
            WHERE order_status IN ('paid', 'refunded')
        ) THEN 'converted'
        WHEN touchpoint_id IN (
            SELECT touchpoint_id FROM app_events WHERE event_name = 'purchase_intent'
        ) THEN 'interested'
        WHEN contact_status = 'reached' THEN 'refused'
        ELSE 'unreached'
    END AS contact_outcome
FROM call_center_contacts
