-- Revenue per category over the slice.
SELECT category, CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue
FROM category_slice GROUP BY category
