-- The three best-retaining cohorts of at least twenty buyers.
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY mean_retention DESC, cohort_month ASC) AS INTEGER) AS rank,
           cohort_month, cohort_label, cohort_size, mean_retention
    FROM (SELECT cohort_month, cohort_label, max(cohort_size) AS cohort_size,
                 avg(retention_pct) AS mean_retention
          FROM cohort_slice GROUP BY cohort_month, cohort_label)
    WHERE cohort_size >= 20)
WHERE rank <= 3
