SELECT DISTINCT
    order_id,
    user_id,
    product_id,
    order_timestamp AS start_date,
    (order_timestamp + to_months(subscription_months))::DATE AS expiry_date,
    if(app_users.lifecycle_stage = 'renewal_due', 'renewal_due', 'new_purchase') AS renewal_window
FROM app_orders
JOIN products USING (product_id)
LEFT JOIN app_users USING (user_id)
WHERE subscription_months > 0
