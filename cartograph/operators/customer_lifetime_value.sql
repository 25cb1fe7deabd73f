-- Per buyer lifetime summary over the fact.
SELECT user_key, min(date_key) AS first_order_date, max(date_key) AS last_order_date,
       count(DISTINCT date_trunc('month', date_key)) AS active_months, count(*) AS orders_count,
       CAST(sum(quantity) AS BIGINT) AS total_units,
       CAST(sum(order_value) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sum(order_value) AS DOUBLE) / count(*) AS avg_order_value,
       CAST(max(date_key) - min(date_key) AS INTEGER) AS tenure_days
FROM fct_orders GROUP BY user_key
