-- uses: touch_features
WITH harmed AS (
    SELECT user_id, 'push_unsubscribe' AS guardrail FROM app_events
    WHERE event_name = 'push_unsubscribe'
    UNION SELECT user_id, 'high_pressure' FROM touch_features WHERE high_pressure_contacts >= 2
    UNION SELECT user_id, 'lead_sla_miss' FROM dealer_leads WHERE coalesce(sla_hours > 24, true)
),
members AS (
    SELECT *, unnest(['push_unsubscribe', 'high_pressure', 'lead_sla_miss']) AS guardrail
    FROM (SELECT user_id, variant FROM experiment_assignments UNION ALL SELECT NULL, NULL)
),
arms AS (
    SELECT
        guardrail,
        nullif(count(*) FILTER (variant = 'control'), 0) AS nc,
        nullif(count(*) FILTER (variant = 'treatment'), 0) AS nt,
        count(harmed.user_id) FILTER (variant = 'control') AS xc,
        count(harmed.user_id) FILTER (variant = 'treatment') AS xt,
        (xc + xt) / (nc + nt) AS q
    FROM members LEFT JOIN harmed USING (user_id, guardrail)
    GROUP BY guardrail
)
SELECT
    guardrail,
    xc AS control_affected,
    xt AS treatment_affected,
    xc / nc AS control_rate,
    xt / nt AS treatment_rate,
    if(q IN (0, 1), 0, (xt / nt - xc / nc) / sqrt(q * (1 - q) * (1 / nc + 1 / nt))) AS z_score,
    coalesce(z_score > 1.96, false) AS breached
FROM arms
