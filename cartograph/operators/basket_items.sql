-- Distinct products of each same-day buyer basket.
SELECT DISTINCT user_key, date_key, product_key FROM fct_orders
