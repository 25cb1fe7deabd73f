-- Census figures of state-years with purchases.
SELECT DISTINCT final_fips AS state_fips, final_state_name AS state_name,
       order_year AS survey_year, median_household_income, total_population
FROM orders_enriched
WHERE final_fips IS NOT NULL AND median_household_income IS NOT NULL
  AND total_population IS NOT NULL
