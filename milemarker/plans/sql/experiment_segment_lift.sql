-- uses: conversion_label
WITH members AS (
    SELECT
        variant,
        converted_next_30d,
        unnest(['lifecycle_stage', 'city_tier', 'acquisition_channel']) AS dimension,
        unnest([lifecycle_stage, city_tier, acquisition_channel]) AS segment
    FROM experiment_assignments JOIN conversion_label USING (user_id) JOIN app_users USING (user_id)
    WHERE variant IN ('control', 'treatment')
),
arms AS (
    SELECT
        dimension,
        segment,
        count(*) FILTER (variant = 'control') AS control_users,
        count(*) FILTER (variant = 'treatment') AS treatment_users,
        avg(converted_next_30d) FILTER (variant = 'control') AS control_rate,
        avg(converted_next_30d) FILTER (variant = 'treatment') AS treatment_rate,
        treatment_rate - control_rate AS absolute_lift,
        1.96 * sqrt(
            control_rate * (1 - control_rate) / control_users
            + treatment_rate * (1 - treatment_rate) / treatment_users
        ) AS margin
    FROM members
    GROUP BY dimension, segment
)
SELECT * EXCLUDE (margin), absolute_lift - margin AS ci_low, absolute_lift + margin AS ci_high
FROM arms
