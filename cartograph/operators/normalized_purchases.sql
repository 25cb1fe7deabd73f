-- Purchase lines typed and cleaned, before deduplication.
SELECT survey_responseid,
       CAST(order_date AS DATE) AS order_date,
       nullif(trim(shipping_address_state), '') AS state,
       CAST(purchase_price_per_unit AS DECIMAL(10,2)) AS unit_price,
       CAST(round(quantity) AS INTEGER) AS quantity,
       trim(asin_isbn_prod_code) AS product_code,
       nullif(trim(title), '') AS title,
       coalesce(nullif(upper(category), ''), 'UNKNOWN') AS category
FROM purchases
