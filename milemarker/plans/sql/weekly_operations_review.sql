-- uses: touches
WITH cases(metric, day, met) AS (
    SELECT 'reach_rate', contact_timestamp, contact_status = 'reached' FROM call_center_contacts
    UNION ALL SELECT 'within_24h_sla_rate', created_at, sla_hours <= 24 FROM dealer_leads
    UNION ALL
    SELECT 'high_pressure_contact_share', min(touchpoint_time), count(*) FILTER (high_pressure) >= 2
    FROM touches
    WHERE touchpoint_time IS NOT NULL
    GROUP BY user_id, yearweek(touchpoint_time)
),
weeks AS (
    SELECT
        metric,
        date_trunc('week', day)::DATE AS week_start,
        count(*) FILTER (met) AS numerator,
        count(*) AS denominator,
        round(1e4 * numerator / denominator) / 1e4 AS rate
    FROM cases
    GROUP BY metric, week_start
)
SELECT weeks.*, earlier.rate AS previous_rate
FROM weeks
LEFT JOIN weeks earlier
    ON earlier.metric = weeks.metric AND earlier.week_start = weeks.week_start - 7
