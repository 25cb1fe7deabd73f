-- Lift of category pairs in same-day baskets.
WITH c AS (SELECT DISTINCT f.user_key, f.date_key, p.category
           FROM fct_orders f JOIN dim_product p ON f.product_key = p.product_key),
     s AS (SELECT category, count(*) AS n FROM c GROUP BY 1),
     t AS (SELECT count(*) AS total FROM (SELECT DISTINCT user_key, date_key FROM c))
SELECT x.category AS category_a, y.category AS category_b, count(*) AS baskets_ab,
       sa.n AS baskets_a, sb.n AS baskets_b, t.total AS total_baskets,
       CAST(count(*) AS DOUBLE) * t.total / (sa.n * sb.n) AS lift
FROM c x JOIN c y ON x.user_key = y.user_key AND x.date_key = y.date_key AND x.category < y.category
JOIN s sa ON sa.category = x.category JOIN s sb ON sb.category = y.category, t
GROUP BY x.category, y.category, sa.n, sb.n, t.total
