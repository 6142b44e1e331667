-- uses: paid_orders
WITH holdings AS (
    SELECT user_id, product_id
    FROM (
        SELECT user_id, product_id FROM paid_orders
        UNION
        SELECT user_id, product_id FROM subscriptions
    )
    SEMI JOIN app_users USING (user_id)
    SEMI JOIN products USING (product_id)
),
holders AS (SELECT product_id, count(*) AS holders FROM holdings GROUP BY ALL),
rules AS (
    SELECT
        b.product_id,
        a.product_id AS because_product_id,
        count(*) AS shared_holders,
        count(*) / any_value(of_a.holders) AS confidence,
        count(*) / any_value(of_a.holders) * (SELECT count(DISTINCT user_id) FROM holdings)
            / any_value(of_b.holders) AS lift
    FROM holdings a
    JOIN holdings b ON a.user_id = b.user_id AND a.product_id <> b.product_id
    JOIN holders of_a ON of_a.product_id = a.product_id
    JOIN holders of_b ON of_b.product_id = b.product_id
    GROUP BY a.product_id, b.product_id
),
strongest AS (
    SELECT h.user_id, r.*
    FROM holdings h
    JOIN rules r ON r.because_product_id = h.product_id
    ANTI JOIN holdings owned ON owned.user_id = h.user_id AND owned.product_id = r.product_id
    QUALIFY row_number() OVER (
        PARTITION BY h.user_id, r.product_id ORDER BY confidence DESC, because_product_id
    ) = 1
)
SELECT
    user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY confidence DESC, product_id)::INT AS position,
    * EXCLUDE (user_id)
FROM strongest
QUALIFY position <= 3
