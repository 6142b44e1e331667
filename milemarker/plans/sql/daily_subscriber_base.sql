WITH calendar AS (
    SELECT
        product_id,
        unnest(generate_series(
            min(start_date), (SELECT max(start_date) FROM subscriptions), INTERVAL 1 DAY
        ))::DATE AS base_date
    FROM subscriptions
    GROUP BY product_id
),
cover AS (
    SELECT
        product_id,
        base_date,
        user_id,
        bool_or(base_date >= start_date AND coalesce(base_date < expiry_date, true)) AS today,
        bool_or(base_date > start_date AND coalesce(base_date <= expiry_date, true)) AS yesterday
    FROM calendar JOIN subscriptions USING (product_id)
    GROUP BY ALL
)
SELECT
    product_id,
    base_date,
    count(*) FILTER (today) AS subscribers,
    count(*) FILTER (today AND NOT yesterday) AS gained,
    count(*) FILTER (yesterday AND NOT today) AS lost
FROM cover
GROUP BY ALL
