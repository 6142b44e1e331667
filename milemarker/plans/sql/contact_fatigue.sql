-- uses: touches, touchpoint_outcomes
WITH contacts AS (
    SELECT
        touchpoint_id,
        user_id,
        touchpoint_time AS sent_on,
        row_number() OVER (ORDER BY touchpoint_time, touchpoint_id) AS turn
    FROM touches
    WHERE touchpoint_status = 'delivered' AND touchpoint_time IS NOT NULL AND channel <> 'organic'
),
last_straws AS (
    SELECT max(turn) AS turn
    FROM contacts
    JOIN (
        SELECT user_id, min(event_timestamp) AS left_on
        FROM app_events WHERE event_name = 'push_unsubscribe' GROUP BY user_id
    ) USING (user_id)
    WHERE left_on - sent_on BETWEEN 0 AND 6
    GROUP BY user_id
),
piled AS (
    SELECT
        *,
        (
            SELECT count(*) FROM contacts
            WHERE user_id = c.user_id AND turn < c.turn AND c.sent_on - sent_on <= 6
        ) AS prior_contacts,
        (turn IN (FROM last_straws))::INT AS unsubscribed
    FROM contacts c
)
SELECT
    channel,
    prior_contacts,
    count(*) AS contacts,
    sum(clicked)::BIGINT AS clicked_contacts,
    sum(paid)::BIGINT AS paid_contacts,
    sum(unsubscribed)::BIGINT AS unsubscribes,
    avg(clicked) AS click_rate,
    avg(paid) AS paid_rate,
    avg(unsubscribed) AS unsubscribe_rate
FROM piled JOIN touchpoint_outcomes USING (touchpoint_id)
GROUP BY ALL
