-- uses: touch_features
SELECT user_id, marketing_consent, coalesce(high_pressure_contacts, 0) AS high_pressure_contacts
FROM app_users
LEFT JOIN touch_features USING (user_id)
ANTI JOIN (FROM app_events WHERE event_name = 'push_unsubscribe') USING (user_id)
WHERE marketing_consent IS DISTINCT FROM 'opt_out' AND coalesce(high_pressure_contacts, 0) < 3
