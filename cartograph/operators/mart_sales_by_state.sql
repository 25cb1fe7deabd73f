-- Monthly lines, revenue and average line value per state name.
SELECT CAST(date_trunc('month', f.date_key) AS DATE) AS month_label,
       CAST(year(f.date_key) AS INTEGER) AS year, CAST(month(f.date_key) AS INTEGER) AS month, s.state_name,
       count(*) AS orders_count, CAST(sum(f.order_value) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sum(f.order_value) AS DOUBLE) / count(*) AS avg_order_value
FROM fct_orders f
JOIN dim_date d ON f.date_key = d.date_key
JOIN dim_state s ON f.state_key = s.state_fips
GROUP BY 1, 2, 3, 4
