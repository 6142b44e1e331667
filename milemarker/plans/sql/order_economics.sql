WITH priced AS (
    SELECT DISTINCT
        order_id,
        product_id,
        gross_revenue,
        products.unit_cost,
        round(list_price::DECIMAL(30, 2) * (1 - coalesce(discount_rate, 0)), 2) AS price
    FROM app_orders LEFT JOIN products USING (product_id)
)
SELECT
    order_id,
    product_id,
    price::DOUBLE AS catalogue_revenue,
    unit_cost::DOUBLE AS catalogue_cost,
    (price - unit_cost)::DOUBLE AS catalogue_margin,
    (gross_revenue - price)::DOUBLE AS booked_difference
FROM priced
