-- State-month cells whose lines or revenue differ between a build over the purchases
-- loaded before 2024-01-01 and the build over all purchases.
WITH old_purchases AS (SELECT * FROM purchases WHERE loaded_at < TIMESTAMP '2024-01-01 00:00:00'),
old_normalized_purchases AS (
SELECT survey_responseid,
       CAST(order_date AS DATE) AS order_date,
       nullif(trim(shipping_address_state), '') AS state,
       CAST(purchase_price_per_unit AS DECIMAL(10,2)) AS unit_price,
       CAST(round(quantity) AS INTEGER) AS quantity,
       trim(asin_isbn_prod_code) AS product_code,
       nullif(trim(title), '') AS title,
       coalesce(nullif(upper(category), ''), 'UNKNOWN') AS category
FROM old_purchases
),
old_dedup_purchases AS (
SELECT survey_responseid, order_date, state, unit_price, quantity, product_code, title, category
FROM old_normalized_purchases
QUALIFY row_number() OVER (
    PARTITION BY survey_responseid, order_date, state, unit_price, quantity, product_code
    ORDER BY title ASC NULLS LAST, category ASC NULLS LAST) = 1
),
old_stg_purchases AS (
SELECT *, CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(quarter(order_date) AS INTEGER) AS order_quarter, strftime(order_date, '%a') AS order_dow
FROM old_dedup_purchases
WHERE survey_responseid IS NOT NULL
  AND order_date BETWEEN DATE '2018-01-01' AND DATE '2024-06-30'
  AND unit_price > 0 AND quantity > 0
),
old_orders_enriched AS (
SELECT p.survey_responseid, p.order_date, p.state AS shipping_postal, p.unit_price, p.quantity,
       coalesce(p.product_code, 'UNKNOWN') AS product_key, p.title, p.category,
       p.order_year, p.order_month, p.order_quarter, p.order_dow,
       p.state IS NULL AS is_digital,
       s.age_group, s.is_hispanic, s.race, s.education, s.income_bracket, s.gender,
       s.sexual_orientation, s.state AS user_state_name, s.accounts_shared_cat,
       s.household_size_cat, s.purchase_frequency,
       ship.state_name AS shipping_state_name, ship.state_fips AS shipping_fips,
       home.postal_code AS home_postal, home.state_fips AS home_fips,
       home.state_name AS home_state_name,
       d.median_household_income, d.total_population,
       CAST(p.unit_price * p.quantity AS DECIMAL(38,2)) AS order_value,
       coalesce(p.state, home.postal_code) AS final_postal,
       coalesce(ship.state_name, s.state) AS final_state_name,
       coalesce(ship.state_fips, home.state_fips) AS final_fips
FROM old_stg_purchases p
LEFT JOIN stg_survey s ON p.survey_responseid = s.survey_responseid
LEFT JOIN state_codes ship ON p.state = ship.postal_code
LEFT JOIN state_codes home ON s.state = home.state_name
LEFT JOIN stg_state_demographics d
       ON coalesce(ship.state_fips, home.state_fips) = d.state_fips
      AND p.order_year = d.survey_year
),
old_fct_orders AS (
SELECT survey_responseid AS user_key, order_date AS date_key,
       coalesce(final_fips, '00') AS state_key, product_key, quantity, unit_price, order_value
FROM old_orders_enriched
),
old_dim_date AS (
SELECT CAST(d AS DATE) AS date_key, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day_of_month, CAST(dayofweek(d) AS INTEGER) AS day_of_week, dayofweek(d) IN (0, 6) AS is_weekend,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year
FROM (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS d
      FROM old_orders_enriched
      HAVING min(order_date) IS NOT NULL)
),
old_mart_sales_by_state AS (
SELECT CAST(date_trunc('month', f.date_key) AS DATE) AS month_label,
       CAST(year(f.date_key) AS INTEGER) AS year, CAST(month(f.date_key) AS INTEGER) AS month, s.state_name,
       count(*) AS orders_count, CAST(sum(f.order_value) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sum(f.order_value) AS DOUBLE) / count(*) AS avg_order_value
FROM old_fct_orders f
JOIN old_dim_date d ON f.date_key = d.date_key
JOIN dim_state s ON f.state_key = s.state_fips
GROUP BY 1, 2, 3, 4
)
SELECT coalesce(o.month_label, n.month_label) AS month_label,
       coalesce(o.state_name, n.state_name) AS state_name,
       o.orders_count AS old_orders, n.orders_count AS new_orders,
       o.total_revenue AS old_revenue, n.total_revenue AS new_revenue
FROM old_mart_sales_by_state o
FULL OUTER JOIN mart_sales_by_state n
  ON o.month_label = n.month_label AND o.state_name = n.state_name
WHERE o.orders_count IS DISTINCT FROM n.orders_count
   OR o.total_revenue IS DISTINCT FROM n.total_revenue
