-- uses: experiment_user_metrics
SELECT
    variant,
    count(*) AS assigned_users,
    sum(reached)::BIGINT AS reached_users,
    round(1e4 * reached_users / assigned_users) / 1e4 AS reach_rate,
    sum(intent_14d)::BIGINT AS intent_14d_users,
    round(1e4 * intent_14d_users / assigned_users) / 1e4 AS intent_14d_rate,
    sum(paid_order_30d)::BIGINT AS paid_order_30d_users,
    round(1e4 * paid_order_30d_users / assigned_users) / 1e4 AS paid_order_30d_rate,
    sum(cents) / 100 AS revenue_30d,
    round(sum(cents) / assigned_users) / 100 AS revenue_per_assigned_user,
    sum(auto_renew_enabled)::BIGINT AS auto_renew_users,
    round(1e4 * auto_renew_users / assigned_users) / 1e4 AS auto_renew_rate,
    sum(push_unsubscribed)::BIGINT AS push_unsubscribed_users,
    round(1e4 * push_unsubscribed_users / assigned_users) / 1e4 AS push_unsubscribe_rate
FROM (SELECT *, round(revenue_30d * 100) AS cents FROM experiment_user_metrics)
GROUP BY variant
ORDER BY list_position(['holdout', 'control', 'treatment'], variant) NULLS LAST, variant
