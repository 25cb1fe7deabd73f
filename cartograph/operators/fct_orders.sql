-- Purchase-line fact.
SELECT survey_responseid AS user_key, order_date AS date_key,
       coalesce(final_fips, '00') AS state_key, product_key, quantity, unit_price, order_value
FROM orders_enriched
