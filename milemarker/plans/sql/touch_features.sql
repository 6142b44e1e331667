-- uses: touches
SELECT
    user_id,
    count(*) AS touchpoints_14d,
    count(*) FILTER (delivered_on = 'call_center') AS delivered_calls,
    count(*) FILTER (delivered_on = 'dealer_lead') AS dealer_lead_touches,
    count(*) FILTER (high_pressure) AS high_pressure_contacts
FROM (SELECT *, if(touchpoint_status = 'delivered', channel, NULL) AS delivered_on FROM touches)
GROUP BY user_id
