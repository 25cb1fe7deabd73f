-- Line-weighted average value of the top categories.
SELECT category, CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sum(orders_count) AS BIGINT) AS orders_count,
       CAST(sum(total_revenue) AS DOUBLE) / nullif(sum(orders_count), 0) AS avg_order_value
FROM category_slice WHERE category IN (SELECT category FROM top_categories)
GROUP BY category
