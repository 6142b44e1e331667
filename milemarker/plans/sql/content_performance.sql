WITH creatives AS (
    SELECT
        campaign_id,
        generate_subscripts(content_items, 1)::INT AS position,
        unnest(content_items).content_id AS content_id,
        unnest(content_items).content_type AS content_type
    FROM campaigns
),
views AS (
    SELECT
        *,
        bool_or(event_name = 'content_click') OVER viewer AS clicked,
        bool_or(event_name = 'purchase_intent') OVER viewer AS intent
    FROM app_events
    WINDOW viewer AS (PARTITION BY campaign_id, content_id, user_id)
    QUALIFY event_name = 'content_exposure'
)
SELECT
    creatives.*,
    count(DISTINCT event_id) AS exposures,
    count(DISTINCT user_id) AS exposed_users,
    count(DISTINCT user_id) FILTER (clicked) AS clicked_users,
    count(DISTINCT user_id) FILTER (intent) AS intent_users,
    count(DISTINCT user_id) FILTER (clicked) / nullif(count(DISTINCT user_id), 0) AS click_rate
FROM creatives LEFT JOIN views USING (campaign_id, content_id)
GROUP BY ALL
