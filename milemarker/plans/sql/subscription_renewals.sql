-- uses: renewal_labels
SELECT
    product_id,
    strftime(expiry_date, '%Y-%m') AS expiry_month,
    auto_renew_flag,
    count(*) AS due_periods,
    sum(renewed)::BIGINT AS renewed_periods,
    avg(renewed) AS renewal_rate
FROM renewal_labels
WHERE renewed IS NOT NULL
GROUP BY ALL
