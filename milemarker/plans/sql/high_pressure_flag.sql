-- uses: touches
SELECT
    touchpoint_id,
    user_id,
    channel,
    touchpoint_rank,
    high_pressure::INT AS is_high_pressure_contact
FROM touches
