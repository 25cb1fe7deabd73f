-- Correlation and least-squares line of per-capita revenue on income.
SELECT count(*) AS n,
       CASE WHEN stddev_samp(x) * stddev_samp(y) <> 0
            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS pearson_r,
       CASE WHEN var_pop(x) <> 0 THEN covar_pop(x, y) / var_pop(x) END AS slope,
       CASE WHEN var_pop(x) <> 0 THEN avg(y) - (covar_pop(x, y) / var_pop(x)) * avg(x) END AS intercept,
       CAST(min(income) AS BIGINT) AS min_income, CAST(max(income) AS BIGINT) AS max_income
FROM (SELECT median_household_income AS income, CAST(median_household_income AS DOUBLE) AS x,
             per_capita_revenue AS y
      FROM state_per_capita
      WHERE median_household_income IS NOT NULL AND per_capita_revenue IS NOT NULL)
