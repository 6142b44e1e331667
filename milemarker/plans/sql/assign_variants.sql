WITH drawn AS (
    SELECT
        user_id,
        'autumn_journeys' AS experiment_id,
        ('0x' || sha256(experiment_id || ':' || user_id)[:15])::BIGINT % 1000000 AS bucket
    FROM app_users
)
SELECT
    user_id,
    experiment_id,
    CASE WHEN bucket < 430000 THEN 'control' WHEN bucket < 860000 THEN 'treatment'
        ELSE 'holdout' END AS variant
FROM drawn
