-- Product sets of one to three items contained in at least 100 same-day baskets.
SELECT [product_key] AS items, 1 AS size, count(*) AS basket_count
FROM basket_items GROUP BY product_key HAVING count(*) >= 100
UNION ALL
SELECT [a.product_key, b.product_key], 2, count(*)
FROM basket_items a JOIN basket_items b
  ON a.user_key = b.user_key AND a.date_key = b.date_key AND a.product_key < b.product_key
GROUP BY a.product_key, b.product_key HAVING count(*) >= 100
UNION ALL
SELECT [a.product_key, b.product_key, c.product_key], 3, count(*)
FROM basket_items a
JOIN basket_items b ON a.user_key = b.user_key AND a.date_key = b.date_key AND a.product_key < b.product_key
JOIN basket_items c ON b.user_key = c.user_key AND b.date_key = c.date_key AND b.product_key < c.product_key
GROUP BY a.product_key, b.product_key, c.product_key HAVING count(*) >= 100
