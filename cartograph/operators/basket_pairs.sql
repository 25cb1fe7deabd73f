-- Product pairs in at least 50 same-day baskets, with single-product and total basket counts.
SELECT p.product_a, p.product_b, p.basket_count, sa.n AS baskets_a, sb.n AS baskets_b,
       (SELECT count(*) FROM (SELECT DISTINCT user_key, date_key FROM basket_items)) AS total_baskets
FROM (SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS basket_count
      FROM basket_items a JOIN basket_items b
        ON a.user_key = b.user_key AND a.date_key = b.date_key AND a.product_key < b.product_key
      GROUP BY 1, 2 HAVING count(*) >= 50) p
JOIN (SELECT product_key, count(*) AS n FROM basket_items GROUP BY 1) sa ON sa.product_key = p.product_a
JOIN (SELECT product_key, count(*) AS n FROM basket_items GROUP BY 1) sb ON sb.product_key = p.product_b
