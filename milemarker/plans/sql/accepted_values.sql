WITH verdicts(check_name, accepted) AS (
    SELECT 'app_users.lifecycle_stage',
        lifecycle_stage IN ('new_owner', 'active_owner', 'renewal_due', 'dormant', 'service_due')
    FROM app_users
    UNION ALL
    SELECT 'app_users.marketing_consent', marketing_consent IN ('opt_in', 'limited', 'opt_out')
    FROM app_users
    UNION ALL
    SELECT 'vehicles.energy_type', energy_type IN ('EV', 'PHEV', 'ICE', 'HEV') FROM vehicles
    UNION ALL
    SELECT 'experiment_assignments.variant', variant IN ('control', 'treatment', 'holdout')
    FROM experiment_assignments
    UNION ALL
    SELECT 'touchpoints.channel',
        channel IN ('app_card', 'push', 'sms', 'call_center', 'dealer_lead', 'organic')
    FROM touchpoints
    UNION ALL
    SELECT 'touchpoints.touchpoint_status', touchpoint_status IN ('delivered', 'failed')
    FROM touchpoints
    UNION ALL
    SELECT 'app_events.event_name',
        event_name IN (
            'app_login', 'feature_use', 'content_exposure', 'content_click',
            'purchase_intent', 'order_create', 'push_unsubscribe'
        )
    FROM app_events
    UNION ALL
    SELECT 'app_orders.order_status', order_status IN ('paid', 'refunded') FROM app_orders
    UNION ALL
    SELECT 'subscriptions.subscription_status', subscription_status IN ('active', 'expired')
    FROM subscriptions
    UNION ALL
    SELECT 'call_center_contacts.contact_status',
        contact_status IN ('reached', 'no_answer', 'invalid_window')
    FROM call_center_contacts
),
tallies(check_name, checked_rows, failed_rows) AS (
    SELECT check_name, count(*), count(*) FILTER (accepted IS NOT TRUE) FROM verdicts GROUP BY ALL
)
SELECT
    check_name,
    if(failed_rows = 0, 'pass', 'warn') AS check_status,
    checked_rows,
    failed_rows,
    coalesce(round(1e6 * failed_rows / nullif(checked_rows, 0)) / 1e6, 0) AS fail_rate
FROM tallies
