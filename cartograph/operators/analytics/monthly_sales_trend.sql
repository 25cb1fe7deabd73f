-- Revenue per year and month.
SELECT year, month, make_date(year, month, 1) AS month_start,
       CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue
FROM sales_slice GROUP BY year, month
