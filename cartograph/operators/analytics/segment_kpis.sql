-- Headline segment figures (unweighted mean of segment averages).
SELECT CAST(coalesce(sum(orders_count), 0) AS BIGINT) AS total_orders,
       CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(38,2)) AS total_revenue,
       avg(avg_order_value) AS avg_order_value
FROM segment_slice
