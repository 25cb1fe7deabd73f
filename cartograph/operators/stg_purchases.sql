-- Valid deduplicated purchase lines with calendar parts.
SELECT *, CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(quarter(order_date) AS INTEGER) AS order_quarter, strftime(order_date, '%a') AS order_dow
FROM dedup_purchases
WHERE survey_responseid IS NOT NULL
  AND order_date BETWEEN DATE '2018-01-01' AND DATE '2024-06-30'
  AND unit_price > 0 AND quantity > 0
