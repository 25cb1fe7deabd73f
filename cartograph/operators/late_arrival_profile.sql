-- Staged lines and revenue per order month and arrival-lag bucket (first load of each line).
SELECT order_month, lag_bucket, count(*) AS lines,
       CAST(sum(unit_price * quantity) AS DECIMAL(38,2)) AS revenue,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY order_month) AS share_of_month
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, unit_price, quantity,
             CASE WHEN lag <= 0 THEN 'same month' WHEN lag = 1 THEN '1 month'
                  WHEN lag <= 3 THEN '2-3 months' WHEN lag <= 6 THEN '4-6 months'
                  ELSE '7+ months' END AS lag_bucket
      FROM (SELECT order_date, unit_price, quantity,
                   datediff('month', date_trunc('month', order_date),
                            date_trunc('month', min(loaded_at))) AS lag
            FROM (SELECT survey_responseid, CAST(order_date AS DATE) AS order_date,
                         nullif(trim(shipping_address_state), '') AS state,
                         CAST(purchase_price_per_unit AS DECIMAL(10,2)) AS unit_price,
                         CAST(round(quantity) AS INTEGER) AS quantity,
                         trim(asin_isbn_prod_code) AS product_code, loaded_at
                  FROM purchases)
            WHERE survey_responseid IS NOT NULL
              AND order_date BETWEEN DATE '2018-01-01' AND DATE '2024-06-30'
              AND unit_price > 0 AND quantity > 0
            GROUP BY survey_responseid, order_date, state, unit_price, quantity, product_code))
GROUP BY order_month, lag_bucket
