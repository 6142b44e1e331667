-- uses: call_reach, lead_sla, quality_scorecard, contact_pressure
FROM call_reach
UNION ALL FROM lead_sla
UNION ALL FROM quality_scorecard
UNION ALL FROM contact_pressure
ORDER BY domain, metric, segment NULLS FIRST
