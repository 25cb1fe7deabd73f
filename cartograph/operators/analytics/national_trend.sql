-- Per year, revenue and the plain mean of state median incomes.
SELECT year, CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue,
       avg(CAST(median_household_income AS DOUBLE)) AS avg_median_income
FROM mart_revenue_vs_income GROUP BY year
