-- Cohort rows of months 0 to 12 with a yyyy-MM label.
SELECT cohort_month, strftime(cohort_month, '%Y-%m') AS cohort_label, cohort_year, months_after,
       active_users, cohort_size, retention_pct
FROM mart_cohort_retention WHERE months_after BETWEEN 0 AND 12
