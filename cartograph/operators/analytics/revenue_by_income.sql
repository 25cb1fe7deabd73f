-- Revenue per year and income bracket.
SELECT year, income_bracket, CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue
FROM segment_slice WHERE income_bracket IS NOT NULL GROUP BY year, income_bracket
