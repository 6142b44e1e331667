-- uses: target_campaigns
WITH options AS (
    SELECT
        user_id,
        variant,
        campaign_id,
        unnest([1, 2, 3, 4]) AS step,
        unnest([primary_channel, 'app_card', 'push', 'call_center']) AS channel
    FROM target_campaigns JOIN campaigns USING (campaign_id)
),
-- What one contact costs on each channel.
costs(channel, unit_cost) AS (
    VALUES
        ('app_card', 0.03), ('push', 0.05), ('sms', 0.18),
        ('call_center', 6.50), ('dealer_lead', 2.80), ('organic', 0)
)
SELECT
    user_id,
    variant,
    campaign_id,
    row_number() OVER (PARTITION BY user_id ORDER BY min(step))::INT AS touchpoint_rank,
    channel,
    max(unit_cost)::DOUBLE AS unit_cost
FROM options LEFT JOIN costs USING (channel)
WHERE (variant = 'control' AND step = 1)
    OR (variant = 'treatment' AND (step < 4 OR campaign_id IN ('CA02', 'CA04')))
GROUP BY user_id, variant, campaign_id, channel
QUALIFY touchpoint_rank <= 3
