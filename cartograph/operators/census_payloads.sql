-- Census payloads split into columns, not yet filtered.
SELECT survey_year,
       json_extract_string(json_payload, '$[0]') AS state_name,
       TRY_CAST(json_extract_string(json_payload, '$[1]') AS BIGINT) AS median_household_income,
       TRY_CAST(json_extract_string(json_payload, '$[2]') AS BIGINT) AS total_population,
       nullif(json_extract_string(json_payload, '$[3]'), '') AS state_fips
FROM load_census
