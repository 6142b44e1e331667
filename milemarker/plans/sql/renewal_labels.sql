-- Whether each period was renewed; null while that is still open.
SELECT
    *,
    CASE WHEN expiry_date + 30 <= (SELECT max(start_date) FROM subscriptions) THEN EXISTS (
        FROM subscriptions later
        WHERE later.user_id = period.user_id
            AND later.product_id = period.product_id
            AND later.start_date > period.start_date
            AND abs(later.start_date - period.expiry_date) <= 30
    )::INT END AS renewed
FROM subscriptions period
WHERE expiry_date > start_date
