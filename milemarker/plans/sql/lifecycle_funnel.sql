-- uses: funnel_depth
WITH stages AS (
    SELECT unnest([
        '01_registered_users', '02_d7_login', '03_d30_core_feature', '04_campaign_reached',
        '05_purchase_intent', '06_order_created', '07_paid_order',
        '08_paid_with_active_subscription'
    ]) AS stage
),
counts AS (
    SELECT stage, (SELECT count(*) FROM funnel_depth WHERE depth >= stage[:2]::INT) AS users
    FROM stages
)
SELECT
    stage,
    users,
    round(1e4 * users / nullif(max(users) OVER (), 0)) / 1e4 AS rate_of_registered,
    round(1e4 * users / nullif(lag(users) OVER (ORDER BY stage), 0)) / 1e4 AS step_conversion_rate
FROM counts
ORDER BY stage
