-- uses: activity_events
SELECT event_id, user_id, event_name, event_timestamp, day_offset::INT AS day_offset
FROM activity_events
WHERE day_offset BETWEEN 0 AND 30
