-- Census payloads where income >= 0 AND population > 0 is false.
SELECT survey_year, state_name, state_fips, median_household_income, total_population
FROM census_payloads
WHERE NOT coalesce(median_household_income >= 0 AND total_population > 0, TRUE)
