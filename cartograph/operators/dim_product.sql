-- Each product's most frequent (title, category) pair.
SELECT product_key, title, category, coalesce(contains(lower(title), 'gift card'), FALSE) AS is_gift_card
FROM (SELECT product_key, title, category, count(*) AS lines
      FROM orders_enriched GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY product_key
                           ORDER BY lines DESC, title ASC NULLS LAST, category ASC NULLS LAST) = 1
