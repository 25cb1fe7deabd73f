-- One line per six-column purchase key: smallest title (NULL last), then category.
SELECT survey_responseid, order_date, state, unit_price, quantity, product_code, title, category
FROM normalized_purchases
QUALIFY row_number() OVER (
    PARTITION BY survey_responseid, order_date, state, unit_price, quantity, product_code
    ORDER BY title ASC NULLS LAST, category ASC NULLS LAST) = 1
