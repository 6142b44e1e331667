-- uses: touch_features
SELECT
    'contact_policy' AS domain,
    'high_pressure_contact_share' AS metric,
    'all_users' AS segment,
    count(*) FILTER (high_pressure_contacts >= 2) AS numerator,
    count(*) AS denominator,
    round(1e4 * numerator / nullif(denominator, 0)) / 1e4 AS rate,
    round(100 * sum(high_pressure_contacts) / denominator) / 100 AS value
FROM touch_features
