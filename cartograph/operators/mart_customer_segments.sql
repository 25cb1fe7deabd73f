-- Yearly lines, units, revenue and average line value per age group and income bracket.
SELECT u.age_group, u.income_bracket, d.year, count(*) AS orders_count,
       CAST(sum(f.quantity) AS BIGINT) AS total_units,
       CAST(sum(f.order_value) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sum(f.order_value) AS DOUBLE) / count(*) AS avg_order_value
FROM fct_orders f
JOIN dim_date d ON f.date_key = d.date_key
JOIN dim_user u ON f.user_key = u.user_key
GROUP BY 1, 2, 3
