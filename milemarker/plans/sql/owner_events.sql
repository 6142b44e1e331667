-- Each event of a registered user once, with its day since registration.
SELECT DISTINCT e.*, event_timestamp - register_date AS day_offset
FROM app_events e JOIN app_users USING (user_id)
