-- Revenue per resident and population band for the third-latest year.
SELECT state_name, state_fips, year, total_revenue, median_household_income, total_population,
       CAST(total_revenue AS DOUBLE) / nullif(total_population, 0) AS per_capita_revenue,
       CASE WHEN total_population < 5000000 THEN '< 5M'
            WHEN total_population < 10000000 THEN '5M–10M'
            WHEN total_population < 20000000 THEN '10M–20M'
            ELSE '20M+' END AS population_band
FROM mart_revenue_vs_income
WHERE year = (SELECT coalesce(max(CASE WHEN pos = 3 THEN year END), min(year))
              FROM (SELECT year, row_number() OVER (ORDER BY year DESC) AS pos
                    FROM (SELECT DISTINCT year FROM mart_revenue_vs_income WHERE year IS NOT NULL)))
