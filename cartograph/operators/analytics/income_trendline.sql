-- The fitted line at 100 evenly spaced incomes.
SELECT CAST(t.i AS INTEGER) AS i, p.income, f.intercept + f.slope * p.income AS fitted_per_capita
FROM income_revenue_fit f, range(0, 100) t(i),
     LATERAL (SELECT CASE WHEN t.i = 99 THEN CAST(f.max_income AS DOUBLE)
                          ELSE CAST(f.min_income AS DOUBLE)
                               + t.i * ((CAST(f.max_income AS DOUBLE) - CAST(f.min_income AS DOUBLE)) / 99)
                     END AS income) p
WHERE f.slope IS NOT NULL
