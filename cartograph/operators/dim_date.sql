-- One row per day from the first to the last order date.
SELECT CAST(d AS DATE) AS date_key, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day_of_month, CAST(dayofweek(d) AS INTEGER) AS day_of_week, dayofweek(d) IN (0, 6) AS is_weekend,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year
FROM (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS d
      FROM orders_enriched
      HAVING min(order_date) IS NOT NULL)
