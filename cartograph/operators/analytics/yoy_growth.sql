-- Year-over-year revenue growth in percent.
SELECT year, total_revenue,
       CASE WHEN prev IS NULL THEN 0.0
            WHEN prev = 0 THEN NULL
            ELSE 100.0 * CAST(total_revenue - prev AS DOUBLE) / CAST(prev AS DOUBLE) END AS growth_pct
FROM (SELECT year, total_revenue, lag(total_revenue) OVER (ORDER BY year) AS prev
      FROM (SELECT year, CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue
            FROM sales_slice GROUP BY year))
