-- Revenue and lines per state and year beside census income and population.
SELECT g.state_name, g.state_fips, g.year, g.total_revenue, g.total_orders,
       c.median_household_income, c.total_population
FROM (SELECT s.state_name, s.state_fips, d.year,
             CAST(sum(f.order_value) AS DECIMAL(38,2)) AS total_revenue, count(*) AS total_orders
      FROM fct_orders f
      JOIN dim_state s ON f.state_key = s.state_fips
      JOIN dim_date d ON f.date_key = d.date_key
      GROUP BY 1, 2, 3) g
LEFT JOIN dim_state_demographics c ON g.state_fips = c.state_fips AND g.year = c.survey_year
