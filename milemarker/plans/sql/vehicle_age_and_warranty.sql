SELECT
    vehicle_id,
    user_id,
    (register_date - purchase_date)::INT AS vehicle_age_days,
    CASE
        WHEN vehicle_age_days <= 30 THEN '0-30d'
        WHEN vehicle_age_days <= 90 THEN '31-90d'
        WHEN vehicle_age_days <= 180 THEN '91-180d'
        WHEN vehicle_age_days <= 365 THEN '181-365d'
        WHEN vehicle_age_days > 365 THEN '366d+'
    END AS vehicle_age_bucket,
    if(vehicle_age_days > 36 * 30, 0, 36 - floor(vehicle_age_days / 30))::INT
        AS warranty_remaining_months
FROM vehicles LEFT JOIN app_users USING (user_id)
