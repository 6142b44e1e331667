-- How many funnel stages each user completes: the place of their first missing milestone.
-- uses: lifecycle_flags
SELECT
    user_id,
    list_position(
        [
            d7_login, d30_core_feature, reached_by_campaign, purchase_intent,
            placed_order, paid_order, renewal_base, 0
        ],
        0
    ) AS depth
FROM lifecycle_flags
