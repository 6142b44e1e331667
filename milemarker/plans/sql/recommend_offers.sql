-- uses: user_profile
WITH needs AS (
    SELECT
        *,
        CASE
            WHEN renewal_due_days <= 60 THEN ['P001', 'renewal_due_high_intent']
            WHEN service_due_days <= 45 THEN ['P005', 'service_due_window']
            WHEN energy_type IN ('EV', 'PHEV') THEN ['P006', 'energy_owner_cross_sell']
            ELSE [
                if(has_advanced_driver_assist = 1, 'P007', 'P008'),
                if(lifecycle_stage = 'dormant', 'dormant_reactivation', 'high_affinity_general')
            ]
        END AS need
    FROM user_profile
)
SELECT
    user_id,
    product_affinity_score AS score,
    need[1] AS recommended_product_id,
    CASE
        WHEN need[1] = 'P005' THEN if(score >= 0.45, 'dealer_lead', 'app_card')
        WHEN need[1] = 'P001' AND score >= 0.55 THEN 'call_center'
        ELSE if(score >= 0.4, 'push', 'app_card')
    END AS recommended_channel,
    need[2] AS reason_code
FROM needs
