-- uses: affinity_outcomes
WITH ranking AS (
    SELECT count(*) AS users, list(label ORDER BY score DESC, user_id) AS labels
    FROM affinity_outcomes
)
SELECT
    users,
    ceil(users / 10)::BIGINT AS decile_users,
    list_avg(labels) AS overall_conversion_rate,
    list_avg(labels[:decile_users]) AS top_decile_conversion_rate,
    list_avg(labels[users - decile_users + 1:]) AS bottom_decile_conversion_rate,
    if(overall_conversion_rate = 0, 0, top_decile_conversion_rate / overall_conversion_rate)
        AS top_decile_lift
FROM ranking
