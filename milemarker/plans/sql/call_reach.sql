SELECT
    'call_center' AS domain,
    'reach_rate' AS metric,
    campaign_id AS segment,
    count(*) FILTER (contact_status = 'reached') AS numerator,
    count(*) AS denominator,
    round(1e4 * numerator / denominator) / 1e4 AS rate,
    round(100 * sum(talk_seconds) / count(talk_seconds)) / 100 AS value
FROM call_center_contacts
GROUP BY campaign_id
