-- Purchase keys found on more than one normalised line.
SELECT survey_responseid, order_date, state, unit_price, quantity, product_code,
       count(*) AS occurrences
FROM normalized_purchases
GROUP BY survey_responseid, order_date, state, unit_price, quantity, product_code
HAVING count(*) > 1
