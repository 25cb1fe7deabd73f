-- Revenue and income series over their maxima, long form.
SELECT year, 'income_index' AS metric, avg_median_income / max(avg_median_income) OVER () AS value
FROM national_trend
UNION ALL
SELECT year, 'revenue_index',
       CAST(total_revenue AS DOUBLE) / max(CAST(total_revenue AS DOUBLE)) OVER ()
FROM national_trend
