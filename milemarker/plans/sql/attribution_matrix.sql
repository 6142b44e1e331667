-- uses: attribution_models
SELECT
    row_number() OVER (ORDER BY round(sum(revenue), 2) DESC, channel)::INT AS position,
    channel,
    sum(if(model = 'first_touch', revenue, 0)) AS first_touch,
    sum(if(model = 'last_touch', revenue, 0)) AS last_touch,
    sum(if(model = 'linear', revenue, 0)) AS linear,
    sum(if(model = 'position_based', revenue, 0)) AS position_based
FROM attribution_models AS credit(model, channel, revenue)
GROUP BY channel
