-- uses: funnel_depth
SELECT
    grouping(cohort_month, acquisition_channel, city_tier)::INT AS rolled_up,
    cohort_month,
    acquisition_channel,
    city_tier,
    count(*) AS registered,
    count(*) FILTER (depth >= 2) AS d7_login,
    count(*) FILTER (depth >= 3) AS d30_core_feature,
    count(*) FILTER (depth >= 4) AS campaign_reached,
    count(*) FILTER (depth >= 5) AS purchase_intent,
    count(*) FILTER (depth >= 6) AS order_created,
    count(*) FILTER (depth >= 7) AS paid_order,
    count(*) FILTER (depth >= 8) AS paid_with_active_subscription
FROM (SELECT *, strftime(register_date, '%Y-%m') AS cohort_month FROM app_users)
JOIN funnel_depth USING (user_id)
GROUP BY CUBE (cohort_month, acquisition_channel, city_tier)
HAVING count(*) > 0
