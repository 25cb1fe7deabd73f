WITH sales AS (
    SELECT state_key, year(date_key) AS year, sum(order_value) AS revenue,
           sum(order_value) FILTER (WHERE month(date_key) <= 6) AS half
    FROM fct_orders WHERE state_key <> '00' GROUP BY ALL),
figures AS (
    SELECT s.state_key, s.year::int AS year, s.revenue::decimal(38,2) AS total_revenue,
           (CASE WHEN s.year = 2024 THEN p.half ELSE p.revenue END)::decimal(38,2) AS previous_revenue,
           c.median_household_income, c.total_population, c.survey_year AS census_year
    FROM sales s
    LEFT JOIN sales p ON p.state_key = s.state_key AND p.year = s.year - 1
    LEFT JOIN LATERAL (
        SELECT * FROM stg_state_demographics d WHERE d.state_fips = s.state_key AND d.survey_year <= s.year
        ORDER BY survey_year DESC, total_population DESC, median_household_income DESC LIMIT 1) c ON true)
SELECT state_key, year, total_revenue, previous_revenue,
       100 * (total_revenue - previous_revenue)::double / previous_revenue::double AS growth_pct,
       median_household_income, total_population, census_year,
       CASE WHEN median_household_income IS NULL THEN NULL WHEN 3 * lower < known THEN 'low'
            WHEN 3 * lower < 2 * known THEN 'middle' ELSE 'high' END AS income_group
FROM (
    SELECT *, (SELECT count(*) FROM figures o WHERE o.year = f.year
               AND o.median_household_income < f.median_household_income) AS lower,
           count(median_household_income) OVER (PARTITION BY year) AS known
    FROM figures f)
