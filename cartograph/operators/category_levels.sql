SELECT s.category, s.month, coalesce(m.total_revenue, 0)::decimal(38,2) AS revenue,
       count(*) OVER (PARTITION BY s.category) AS length,
       CASE WHEN count(*) OVER around = 13 THEN median(coalesce(m.total_revenue, 0)::double) OVER around END AS level
FROM (
    SELECT category, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::date AS month
    FROM mart_sales_by_category_monthly GROUP BY category) s
LEFT JOIN mart_sales_by_category_monthly m ON m.category = s.category AND m.month = s.month
WINDOW around AS (PARTITION BY s.category ORDER BY s.month ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING)
