WITH planned(variant, share) AS (VALUES ('control', 0.43), ('treatment', 0.43), ('holdout', 0.14)),
arms AS (
    SELECT
        variant,
        count(user_id) AS users,
        coalesce(max(share), 0)::DOUBLE AS p,
        (SELECT nullif(count(*), 0) FROM experiment_assignments) AS n
    FROM experiment_assignments FULL JOIN planned USING (variant)
    GROUP BY variant
)
SELECT
    variant,
    users AS assigned_users,
    p AS planned_share,
    users / n AS observed_share,
    (users - n * p) / nullif(sqrt(n * p * (1 - p)), 0) AS z_score,
    p = 0 OR coalesce(abs(z_score) > 3.29, false) AS mismatch
FROM arms
