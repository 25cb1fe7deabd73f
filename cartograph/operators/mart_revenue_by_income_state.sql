-- All-time lines and revenue per income bracket and state FIPS.
SELECT u.income_bracket, s.state_fips AS state_key, count(*) AS orders_count,
       CAST(sum(f.order_value) AS DECIMAL(38,2)) AS total_revenue
FROM fct_orders f
JOIN dim_user u ON f.user_key = u.user_key
JOIN dim_state s ON f.state_key = s.state_fips
GROUP BY 1, 2
