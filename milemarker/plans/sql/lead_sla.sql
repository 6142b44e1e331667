SELECT
    'dealer_lead' AS domain,
    'within_24h_sla_rate' AS metric,
    lead_type AS segment,
    count(*) FILTER (sla_hours <= 24) AS numerator,
    count(*) AS denominator,
    round(1e4 * numerator / denominator) / 1e4 AS rate,
    round(avg(sla_hours)::DECIMAL(28, 8), 2)::DOUBLE AS value
FROM dealer_leads
GROUP BY lead_type
