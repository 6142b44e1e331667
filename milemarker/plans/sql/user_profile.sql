-- uses: vehicle_age_and_warranty
SELECT *
FROM app_users
JOIN vehicles USING (user_id)
JOIN user_features USING (user_id)
JOIN experiment_assignments USING (user_id)
JOIN vehicle_age_and_warranty USING (user_id, vehicle_id)
WHERE vehicle_id IN (SELECT min(vehicle_id) FROM vehicles GROUP BY user_id)
