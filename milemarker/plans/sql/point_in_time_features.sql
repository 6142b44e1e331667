-- uses: touches, assigned_orders, conversion_label
WITH contacts AS (
    SELECT
        a.user_id,
        count(*) FILTER (touchpoint_time >= assigned_at - 14) AS touchpoints_14d,
        count(*) FILTER (channel = 'call_center' AND touchpoint_status = 'delivered')
            AS delivered_calls,
        count(*) FILTER (channel = 'dealer_lead' AND touchpoint_status = 'delivered')
            AS dealer_lead_touches,
        count(*) FILTER (high_pressure) AS high_pressure_contacts
    FROM experiment_assignments a
    LEFT JOIN touches t ON t.user_id = a.user_id AND touchpoint_time < assigned_at
    GROUP BY ALL
),
usage AS (
    SELECT
        a.user_id,
        count(DISTINCT event_id)
            FILTER (event_name = 'app_login' AND event_timestamp >= assigned_at - 30) AS logins_30d,
        count(DISTINCT event_id)
            FILTER (event_name = 'feature_use' AND event_timestamp >= assigned_at - 30)
            AS feature_uses_30d,
        min(assigned_at - event_timestamp)::INT AS days_since_event
    FROM experiment_assignments a
    LEFT JOIN app_events e
        ON e.user_id = a.user_id AND event_timestamp < assigned_at AND received_at < assigned_at
    GROUP BY ALL
)
SELECT
    contacts.*,
    usage.* EXCLUDE (user_id),
    (SELECT count(*) FROM assigned_orders WHERE user_id = contacts.user_id AND day_offset < 0)
        AS prior_paid_orders,
    converted_next_30d
FROM contacts JOIN usage USING (user_id) JOIN conversion_label USING (user_id)
