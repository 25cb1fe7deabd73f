-- Wide-table lines whose age group is NULL.
SELECT survey_responseid, order_date, product_key, order_value
FROM orders_enriched WHERE age_group IS NULL
