-- uses: model_features
WITH categories AS (
    SELECT
        user_id, city_tier, acquisition_channel, lifecycle_stage, marketing_consent,
        model_segment, energy_type, vehicle_age_bucket
    FROM model_features
),
numbers AS (
    SELECT * EXCLUDE (
        converted_next_30d, city_tier, acquisition_channel, lifecycle_stage, marketing_consent,
        model_segment, energy_type, vehicle_age_bucket
    )
    FROM model_features
),
filled_numbers AS (
    SELECT
        user_id,
        coalesce(
            COLUMNS(* EXCLUDE (user_id)), median(COLUMNS(* EXCLUDE (user_id))) OVER (), 0
        )::DOUBLE
    FROM numbers
)
SELECT *
FROM (SELECT user_id, converted_next_30d FROM model_features)
JOIN (SELECT coalesce(COLUMNS(*), 'unknown') FROM categories) USING (user_id)
JOIN filled_numbers USING (user_id)
