-- Every declared assertion over staging, star and marts with its failure count.
SELECT model, "check", columns, failures, failures = 0 AS passed FROM (
SELECT 'stg_purchases' AS model, 'not_null' AS "check", 'survey_responseid' AS columns, count(*) FILTER (WHERE survey_responseid IS NULL) AS failures FROM stg_purchases
UNION ALL
SELECT 'stg_purchases' AS model, 'not_null' AS "check", 'order_date' AS columns, count(*) FILTER (WHERE order_date IS NULL) AS failures FROM stg_purchases
UNION ALL
SELECT 'stg_purchases' AS model, 'unique_combination' AS "check", 'survey_responseid, order_date, state, unit_price, quantity, product_code' AS columns, (SELECT count(*) FROM (SELECT 1 FROM stg_purchases GROUP BY survey_responseid, order_date, state, unit_price, quantity, product_code HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'stg_purchases' AS model, 'expression' AS "check", 'unit_price > 0' AS columns, count(*) FILTER (WHERE NOT coalesce(unit_price > 0, TRUE)) AS failures FROM stg_purchases
UNION ALL
SELECT 'stg_purchases' AS model, 'expression' AS "check", 'quantity > 0' AS columns, count(*) FILTER (WHERE NOT coalesce(quantity > 0, TRUE)) AS failures FROM stg_purchases
UNION ALL
SELECT 'stg_survey' AS model, 'not_null' AS "check", 'survey_responseid' AS columns, count(*) FILTER (WHERE survey_responseid IS NULL) AS failures FROM stg_survey
UNION ALL
SELECT 'stg_survey' AS model, 'unique' AS "check", 'survey_responseid' AS columns, (SELECT count(*) FROM (SELECT survey_responseid FROM stg_survey WHERE survey_responseid IS NOT NULL GROUP BY survey_responseid HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'stg_state_demographics' AS model, 'not_null' AS "check", 'survey_year' AS columns, count(*) FILTER (WHERE survey_year IS NULL) AS failures FROM stg_state_demographics
UNION ALL
SELECT 'stg_state_demographics' AS model, 'not_null' AS "check", 'state_name' AS columns, count(*) FILTER (WHERE state_name IS NULL) AS failures FROM stg_state_demographics
UNION ALL
SELECT 'stg_state_demographics' AS model, 'not_null' AS "check", 'median_household_income' AS columns, count(*) FILTER (WHERE median_household_income IS NULL) AS failures FROM stg_state_demographics
UNION ALL
SELECT 'stg_state_demographics' AS model, 'not_null' AS "check", 'total_population' AS columns, count(*) FILTER (WHERE total_population IS NULL) AS failures FROM stg_state_demographics
UNION ALL
SELECT 'stg_state_demographics' AS model, 'not_null' AS "check", 'state_fips' AS columns, count(*) FILTER (WHERE state_fips IS NULL) AS failures FROM stg_state_demographics
UNION ALL
SELECT 'stg_state_demographics' AS model, 'unique_combination' AS "check", 'survey_year, state_fips' AS columns, (SELECT count(*) FROM (SELECT 1 FROM stg_state_demographics GROUP BY survey_year, state_fips HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'stg_state_demographics' AS model, 'expression' AS "check", 'median_household_income >= 0' AS columns, count(*) FILTER (WHERE NOT coalesce(median_household_income >= 0, TRUE)) AS failures FROM stg_state_demographics
UNION ALL
SELECT 'stg_state_demographics' AS model, 'expression' AS "check", 'total_population > 0' AS columns, count(*) FILTER (WHERE NOT coalesce(total_population > 0, TRUE)) AS failures FROM stg_state_demographics
UNION ALL
SELECT 'stg_state_demographics' AS model, 'accepted_values' AS "check", 'state_fips' AS columns, (SELECT count(*) FROM (SELECT state_fips FROM stg_state_demographics WHERE state_fips IS NOT NULL AND state_fips NOT IN ('01', '02', '04', '05', '06', '08', '09', '10', '11', '12', '13', '15', '16', '17', '18', '19', '20', '21', '22', '23', '24', '25', '26', '27', '28', '29', '30', '31', '32', '33', '34', '35', '36', '37', '38', '39', '40', '41', '42', '44', '45', '46', '47', '48', '49', '50', '51', '53', '54', '55', '56', '72') GROUP BY state_fips)) AS failures
UNION ALL
SELECT 'stg_state_codes' AS model, 'not_null' AS "check", 'postal_code' AS columns, count(*) FILTER (WHERE postal_code IS NULL) AS failures FROM state_codes
UNION ALL
SELECT 'stg_state_codes' AS model, 'not_null' AS "check", 'state_fips' AS columns, count(*) FILTER (WHERE state_fips IS NULL) AS failures FROM state_codes
UNION ALL
SELECT 'stg_state_codes' AS model, 'unique' AS "check", 'postal_code' AS columns, (SELECT count(*) FROM (SELECT postal_code FROM state_codes WHERE postal_code IS NOT NULL GROUP BY postal_code HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'orders_enriched' AS model, 'not_null' AS "check", 'age_group' AS columns, count(*) FILTER (WHERE age_group IS NULL) AS failures FROM orders_enriched
UNION ALL
SELECT 'fct_orders' AS model, 'not_null' AS "check", 'user_key' AS columns, count(*) FILTER (WHERE user_key IS NULL) AS failures FROM fct_orders
UNION ALL
SELECT 'fct_orders' AS model, 'not_null' AS "check", 'date_key' AS columns, count(*) FILTER (WHERE date_key IS NULL) AS failures FROM fct_orders
UNION ALL
SELECT 'fct_orders' AS model, 'not_null' AS "check", 'state_key' AS columns, count(*) FILTER (WHERE state_key IS NULL) AS failures FROM fct_orders
UNION ALL
SELECT 'fct_orders' AS model, 'not_null' AS "check", 'product_key' AS columns, count(*) FILTER (WHERE product_key IS NULL) AS failures FROM fct_orders
UNION ALL
SELECT 'dim_date' AS model, 'not_null' AS "check", 'date_key' AS columns, count(*) FILTER (WHERE date_key IS NULL) AS failures FROM dim_date
UNION ALL
SELECT 'dim_date' AS model, 'unique' AS "check", 'date_key' AS columns, (SELECT count(*) FROM (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL GROUP BY date_key HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'dim_user' AS model, 'not_null' AS "check", 'user_key' AS columns, count(*) FILTER (WHERE user_key IS NULL) AS failures FROM dim_user
UNION ALL
SELECT 'dim_user' AS model, 'unique' AS "check", 'user_key' AS columns, (SELECT count(*) FROM (SELECT user_key FROM dim_user WHERE user_key IS NOT NULL GROUP BY user_key HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'dim_product' AS model, 'not_null' AS "check", 'product_key' AS columns, count(*) FILTER (WHERE product_key IS NULL) AS failures FROM dim_product
UNION ALL
SELECT 'dim_product' AS model, 'unique' AS "check", 'product_key' AS columns, (SELECT count(*) FROM (SELECT product_key FROM dim_product WHERE product_key IS NOT NULL GROUP BY product_key HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'dim_state' AS model, 'not_null' AS "check", 'state_postal' AS columns, count(*) FILTER (WHERE state_postal IS NULL) AS failures FROM dim_state
UNION ALL
SELECT 'dim_state' AS model, 'not_null' AS "check", 'state_fips' AS columns, count(*) FILTER (WHERE state_fips IS NULL) AS failures FROM dim_state
UNION ALL
SELECT 'dim_state' AS model, 'unique' AS "check", 'state_postal' AS columns, (SELECT count(*) FROM (SELECT state_postal FROM dim_state WHERE state_postal IS NOT NULL GROUP BY state_postal HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'mart_sales_by_state' AS model, 'not_null' AS "check", 'month' AS columns, count(*) FILTER (WHERE month IS NULL) AS failures FROM mart_sales_by_state
UNION ALL
SELECT 'mart_sales_by_state' AS model, 'not_null' AS "check", 'year' AS columns, count(*) FILTER (WHERE year IS NULL) AS failures FROM mart_sales_by_state
UNION ALL
SELECT 'mart_sales_by_state' AS model, 'not_null' AS "check", 'state_name' AS columns, count(*) FILTER (WHERE state_name IS NULL) AS failures FROM mart_sales_by_state
UNION ALL
SELECT 'mart_sales_by_state' AS model, 'unique_combination' AS "check", 'month, year, state_name' AS columns, (SELECT count(*) FROM (SELECT 1 FROM mart_sales_by_state GROUP BY month, year, state_name HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'mart_sales_by_category' AS model, 'not_null' AS "check", 'month' AS columns, count(*) FILTER (WHERE month IS NULL) AS failures FROM mart_sales_by_category
UNION ALL
SELECT 'mart_sales_by_category' AS model, 'not_null' AS "check", 'year' AS columns, count(*) FILTER (WHERE year IS NULL) AS failures FROM mart_sales_by_category
UNION ALL
SELECT 'mart_sales_by_category' AS model, 'not_null' AS "check", 'category' AS columns, count(*) FILTER (WHERE category IS NULL) AS failures FROM mart_sales_by_category
UNION ALL
SELECT 'mart_sales_by_category' AS model, 'unique_combination' AS "check", 'month, year, category' AS columns, (SELECT count(*) FROM (SELECT 1 FROM mart_sales_by_category GROUP BY month, year, category HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'mart_customer_segments' AS model, 'not_null' AS "check", 'age_group' AS columns, count(*) FILTER (WHERE age_group IS NULL) AS failures FROM mart_customer_segments
UNION ALL
SELECT 'mart_customer_segments' AS model, 'not_null' AS "check", 'income_bracket' AS columns, count(*) FILTER (WHERE income_bracket IS NULL) AS failures FROM mart_customer_segments
UNION ALL
SELECT 'mart_cohort_retention' AS model, 'not_null' AS "check", 'cohort_month' AS columns, count(*) FILTER (WHERE cohort_month IS NULL) AS failures FROM mart_cohort_retention
UNION ALL
SELECT 'mart_cohort_retention' AS model, 'not_null' AS "check", 'active_users' AS columns, count(*) FILTER (WHERE active_users IS NULL) AS failures FROM mart_cohort_retention
UNION ALL
SELECT 'mart_cohort_retention' AS model, 'not_null' AS "check", 'cohort_size' AS columns, count(*) FILTER (WHERE cohort_size IS NULL) AS failures FROM mart_cohort_retention
UNION ALL
SELECT 'mart_top_products' AS model, 'not_null' AS "check", 'product_key' AS columns, count(*) FILTER (WHERE product_key IS NULL) AS failures FROM mart_top_products
UNION ALL
SELECT 'mart_revenue_by_income_state' AS model, 'not_null' AS "check", 'income_bracket' AS columns, count(*) FILTER (WHERE income_bracket IS NULL) AS failures FROM mart_revenue_by_income_state
UNION ALL
SELECT 'mart_revenue_by_income_state' AS model, 'not_null' AS "check", 'state_key' AS columns, count(*) FILTER (WHERE state_key IS NULL) AS failures FROM mart_revenue_by_income_state
)
