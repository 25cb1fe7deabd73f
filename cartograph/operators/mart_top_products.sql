-- The 50 highest-revenue product-year rows.
SELECT f.product_key, p.title, p.category, d.year,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(f.order_value) AS DECIMAL(38,2)) AS total_revenue
FROM fct_orders f
LEFT JOIN dim_product p ON f.product_key = p.product_key
LEFT JOIN dim_date d ON f.date_key = d.date_key
GROUP BY 1, 2, 3, 4
ORDER BY total_revenue DESC, total_quantity DESC, product_key ASC, year ASC
LIMIT 50
