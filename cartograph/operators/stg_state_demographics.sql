-- Valid census figures: FIPS present, income >= 0, population > 0.
SELECT * FROM census_payloads
WHERE state_fips IS NOT NULL AND median_household_income >= 0 AND total_population > 0
