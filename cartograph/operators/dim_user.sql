-- Distinct buyers with their survey attributes.
SELECT DISTINCT survey_responseid AS user_key, age_group, is_hispanic, race, education,
       income_bracket, gender, sexual_orientation, user_state_name AS home_state_name,
       accounts_shared_cat, household_size_cat, purchase_frequency
FROM orders_enriched
