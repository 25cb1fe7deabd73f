-- Retention of each top cohort one, two and three months after its start.
SELECT t.cohort_label,
       max(CASE WHEN c.months_after = 1 THEN c.retention_pct END) AS month_1,
       max(CASE WHEN c.months_after = 2 THEN c.retention_pct END) AS month_2,
       max(CASE WHEN c.months_after = 3 THEN c.retention_pct END) AS month_3
FROM top_cohorts t LEFT JOIN retention_curves c ON t.cohort_month = c.cohort_month
GROUP BY t.cohort_month, t.cohort_label
