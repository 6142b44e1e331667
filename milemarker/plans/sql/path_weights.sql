-- The weight of every touch in every order, per model and lookback; a null lookback has no limit.
-- uses: paid_orders, journey_touches
WITH steps AS (
    SELECT
        lookback_days,
        order_id,
        gross_revenue,
        channel,
        journey_touches.campaign_id,
        row_number() OVER (path ORDER BY touchpoint_time, touchpoint_id) AS place,
        count(*) OVER path AS n
    FROM (SELECT *, unnest([7, 30, NULL]) AS lookback_days FROM paid_orders)
    JOIN journey_touches USING (user_id)
    WHERE touchpoint_time <= order_timestamp
        AND coalesce(order_timestamp - touchpoint_time <= lookback_days, true)
    WINDOW path AS (PARTITION BY lookback_days, order_id)
)
SELECT
    *,
    unnest(['first_touch', 'last_touch', 'linear', 'position_based']) AS attribution_model,
    unnest([
        (place = 1)::DOUBLE,
        (place = n)::DOUBLE,
        1 / n,
        if(n <= 2, 1 / n, if(place IN (1, n), 0.4, 0.2 / (n - 2)))
    ]) AS weight
FROM steps
