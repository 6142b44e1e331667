-- uses: paid_orders
SELECT
    row_number() OVER (ORDER BY sum(gross_revenue) DESC, product_category)::INT AS position,
    product_category,
    sum(gross_revenue)::DOUBLE AS gross_revenue
FROM paid_orders JOIN products USING (product_id)
GROUP BY product_category
