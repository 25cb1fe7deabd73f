-- The state lookup.
SELECT postal_code AS state_postal, state_name, state_fips FROM state_codes
