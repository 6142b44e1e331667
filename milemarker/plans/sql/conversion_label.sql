-- uses: assigned_orders
SELECT
    user_id,
    (user_id IN (SELECT user_id FROM assigned_orders WHERE day_offset BETWEEN 0 AND 30))::INT
        AS converted_next_30d
FROM experiment_assignments
