-- Daily lines, revenue and average line value per product category.
SELECT f.date_key AS month, CAST(year(f.date_key) AS INTEGER) AS year, p.category,
       count(*) AS orders_count, CAST(sum(f.order_value) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sum(f.order_value) AS DOUBLE) / count(*) AS avg_order_value
FROM fct_orders f
JOIN dim_date d ON f.date_key = d.date_key
JOIN dim_product p ON f.product_key = p.product_key
GROUP BY 1, 2, 3
