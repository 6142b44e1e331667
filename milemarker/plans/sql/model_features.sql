-- uses: user_profile, conversion_label, touch_features
SELECT
    user_id,
    converted_next_30d,
    city_tier, acquisition_channel, lifecycle_stage, marketing_consent,
    model_segment, energy_type, vehicle_age_bucket, has_advanced_driver_assist,
    trips_30d, app_sessions_30d, remote_commands_30d, driving_score, energy_efficiency_score,
    service_due_days, warranty_remaining_months, renewal_due_days,
    product_affinity_score, churn_risk_score,
    coalesce(COLUMNS(touch_features.* EXCLUDE (user_id)), 0)
FROM user_profile
JOIN conversion_label USING (user_id)
LEFT JOIN touch_features USING (user_id)
