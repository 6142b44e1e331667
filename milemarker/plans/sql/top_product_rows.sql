-- uses: product_revenue
SELECT
    row_number() OVER (
        ORDER BY gross_revenue DESC, product_category, product_name, order_channel NULLS FIRST
    )::INT AS position,
    * EXCLUDE (direct_cost, gross_margin, margin_rate, avg_order_value)
FROM product_revenue
QUALIFY position <= 10
