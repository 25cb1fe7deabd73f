-- Deduplicated lines that staging rejects, with the first rule they break.
SELECT * FROM (
    SELECT *,
           CASE WHEN survey_responseid IS NULL THEN 'missing_user'
                WHEN order_date IS NULL OR order_date < DATE '2018-01-01'
                     OR order_date > DATE '2024-06-30' THEN 'date_out_of_range'
                WHEN unit_price IS NULL OR unit_price <= 0 THEN 'bad_price'
                WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
           END AS reason
    FROM dedup_purchases)
WHERE reason IS NOT NULL
