-- Typed survey answers, one row per submission with an id.
SELECT survey_responseid,
       trim(q_demos_age) AS age_group,
       CASE WHEN lower(q_demos_hispanic) IN ('yes', 'true') THEN TRUE
            WHEN lower(q_demos_hispanic) IN ('no', 'false') THEN FALSE END AS is_hispanic,
       upper(trim(q_demos_race)) AS race,
       upper(trim(q_demos_education)) AS education,
       trim(q_demos_income) AS income_bracket,
       upper(trim(q_demos_gender)) AS gender,
       upper(trim(q_sexual_orientation)) AS sexual_orientation,
       upper(trim(q_demos_state)) AS state,
       nullif(trim(q_amazon_use_howmany), '') AS accounts_shared_cat,
       nullif(trim(q_amazon_use_hh_size), '') AS household_size_cat,
       nullif(trim(q_amazon_use_how_oft), '') AS purchase_frequency,
       nullif(trim(q_substance_use_cigarettes), '') AS substance_use_cigarettes,
       nullif(trim(q_substance_use_marijuana), '') AS substance_use_marijuana,
       nullif(trim(q_substance_use_alcohol), '') AS substance_use_alcohol,
       nullif(trim(q_personal_diabetes), '') AS personal_diabetes,
       nullif(trim(q_personal_wheelchair), '') AS personal_wheelchair,
       nullif(trim(q_life_changes), '') AS life_changes,
       nullif(trim(q_sell_your_data), '') AS sell_your_data,
       nullif(trim(q_sell_consumer_data), '') AS sell_consumer_data,
       nullif(trim(q_small_biz_use), '') AS small_biz_use,
       nullif(trim(q_census_use), '') AS census_use,
       nullif(trim(q_research_society), '') AS research_society
FROM survey
WHERE survey_responseid IS NOT NULL
