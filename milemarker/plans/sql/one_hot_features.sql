-- uses: user_profile
WITH levels AS (
    SELECT
        user_id,
        unnest(range(7)) AS column_number,
        unnest([
            'city_tier', 'acquisition_channel', 'lifecycle_stage', 'marketing_consent',
            'model_segment', 'energy_type', 'vehicle_age_bucket'
        ]) AS source_column,
        coalesce(unnest([
            city_tier, acquisition_channel, lifecycle_stage, marketing_consent,
            model_segment, energy_type, vehicle_age_bucket
        ]), 'unknown') AS level
    FROM user_profile
)
SELECT
    user_id,
    source_column,
    source_column || '_' || level AS feature_name,
    (14 + dense_rank() OVER (ORDER BY column_number, level))::INT AS feature_index
FROM levels
