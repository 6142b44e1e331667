-- uses: channel_funnel
SELECT
    row_number() OVER (ORDER BY paid_conversion_rate DESC NULLS LAST, channel)::INT AS position,
    channel,
    COLUMNS('_rate$')
FROM channel_funnel
