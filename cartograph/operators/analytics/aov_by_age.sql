-- Segment averages with the age-group display position.
SELECT age_group, year, income_bracket, avg_order_value,
       CAST(CASE age_group WHEN '18 - 24 years' THEN 1 WHEN '25 - 34 years' THEN 2
                           WHEN '35 - 44 years' THEN 3 WHEN '45 - 54 years' THEN 4
                           WHEN '55 - 64 years' THEN 5 WHEN '65 years and over' THEN 6 END AS INTEGER) AS age_order
FROM segment_slice
