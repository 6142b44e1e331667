-- uses: user_profile
WITH targets AS (
    SELECT
        user_id,
        variant,
        CASE
            WHEN lifecycle_stage = 'new_owner' THEN 'CA01'
            WHEN lifecycle_stage = 'renewal_due' THEN 'CA02'
            WHEN lifecycle_stage = 'service_due' OR service_due_days <= 45 THEN 'CA04'
            WHEN energy_type IN ('EV', 'PHEV') THEN 'CA05'
            WHEN has_advanced_driver_assist = 1 THEN 'CA07'
            WHEN lifecycle_stage = 'dormant' THEN 'CA06'
            ELSE 'CA03'
        END AS campaign_id
    FROM user_profile
)
SELECT
    targets.*,
    primary_product_id AS product_id,
    coalesce(content_items[1].content_id, 'C001') AS content_id
FROM targets LEFT JOIN campaigns USING (campaign_id)
