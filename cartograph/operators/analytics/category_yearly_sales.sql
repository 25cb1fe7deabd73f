-- Revenue per year of the top categories.
SELECT year, category, CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue
FROM category_slice WHERE category IN (SELECT category FROM top_categories)
GROUP BY year, category
