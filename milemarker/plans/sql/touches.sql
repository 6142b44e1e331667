-- Each touch once, with whether it is a high-pressure contact.
SELECT DISTINCT
    *,
    coalesce(channel IN ('call_center', 'sms') AND touchpoint_rank >= 3, false) AS high_pressure
FROM touchpoints
