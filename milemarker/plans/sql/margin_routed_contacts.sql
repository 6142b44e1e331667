-- uses: recommend_offers, conversion_label
WITH placed AS (
    SELECT
        *,
        (10 * (row_number() OVER (ORDER BY score DESC, user_id) - 1) // count(*) OVER () + 1)::INT
            AS score_decile
    FROM recommend_offers JOIN conversion_label USING (user_id)
    WHERE score IS NOT NULL
)
SELECT
    user_id,
    recommended_product_id,
    score_decile,
    avg(converted_next_30d) OVER (PARTITION BY score_decile) AS conversion_probability,
    conversion_probability * (list_price - unit_cost) AS expected_margin,
    coalesce(round(expected_margin, 9) >= 6.5, false) AS covers_call,
    coalesce(round(expected_margin, 9) >= 2.8, false) AS covers_lead,
    score_decile = 1 AND covers_call AS in_call_queue
FROM placed LEFT JOIN products ON product_id = recommended_product_id
