WITH readings AS (
    SELECT *
    FROM (
        SELECT
            strftime(register_date, '%Y-%m') AS cohort_month,
            COLUMNS(user_features.* EXCLUDE (user_id))::DOUBLE
        FROM app_users JOIN user_features USING (user_id)
    ) UNPIVOT INCLUDE NULLS (value FOR feature_name IN (COLUMNS(* EXCLUDE (cohort_month))))
),
sorted AS (
    SELECT feature_name, list(value ORDER BY value NULLS LAST) AS ascending, count(value) AS n
    FROM readings
    GROUP BY ALL
),
deciles AS (
    SELECT feature_name, [ascending[ceil(k * n / 10)::BIGINT] FOR k IN range(1, 10)] AS cuts
    FROM sorted
),
binned AS (
    SELECT
        feature_name,
        cohort_month,
        if(value IS NULL, -1, len([cut FOR cut IN cuts IF cut < value])) AS bin,
        count(*) AS members
    FROM readings JOIN deciles USING (feature_name)
    GROUP BY ALL
),
cohorts AS (
    SELECT
        feature_name,
        cohort_month,
        sum(members)::BIGINT AS users,
        sum(users) OVER (PARTITION BY feature_name) AS everyone
    FROM binned
    GROUP BY feature_name, cohort_month
),
shares AS (
    SELECT
        feature_name,
        cohort_month,
        users,
        greatest(in_bin / everyone, 1e-4) AS expected,
        greatest(coalesce(members, 0) / users, 1e-4) AS actual
    FROM cohorts
    JOIN (SELECT feature_name, bin, sum(members) AS in_bin FROM binned GROUP BY ALL)
        USING (feature_name)
    LEFT JOIN binned USING (feature_name, cohort_month, bin)
)
SELECT
    feature_name,
    cohort_month,
    users,
    sum((actual - expected) * ln(actual / expected)) AS stability_index,
    stability_index > 0.1 AS drifted
FROM shares
GROUP BY feature_name, cohort_month, users
