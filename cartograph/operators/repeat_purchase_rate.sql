-- Share of buyer-product pairs bought again within 90 days, per category and year.
SELECT p.category, y.year, count(*) AS pairs, count(*) FILTER (WHERE y.rep) AS repeat_pairs,
       CAST(count(*) FILTER (WHERE y.rep) AS DOUBLE) / count(*) AS repeat_rate
FROM (SELECT user_key, product_key, CAST(year(date_key) AS INTEGER) AS year,
             coalesce(bool_or(gap <= 90), FALSE) AS rep
      FROM (SELECT *, date_key - lag(date_key) OVER (PARTITION BY user_key, product_key
                                                     ORDER BY date_key) AS gap
            FROM (SELECT DISTINCT user_key, product_key, date_key FROM fct_orders
                  WHERE product_key NOT IN ('', 'UNKNOWN')))
      GROUP BY 1, 2, 3) y
JOIN dim_product p ON p.product_key = y.product_key
GROUP BY 1, 2
