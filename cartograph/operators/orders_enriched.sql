-- Staged purchases beside buyer answers, shipping and home state, census figures.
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
FROM stg_purchases p
LEFT JOIN stg_survey s ON p.survey_responseid = s.survey_responseid
LEFT JOIN state_codes ship ON p.state = ship.postal_code
LEFT JOIN state_codes home ON s.state = home.state_name
LEFT JOIN stg_state_demographics d
       ON coalesce(ship.state_fips, home.state_fips) = d.state_fips
      AND p.order_year = d.survey_year
