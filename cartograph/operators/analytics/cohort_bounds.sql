-- Range of the cohort mart.
SELECT CAST(min(cohort_year) AS INTEGER) AS min_cohort_year,
       CAST(max(cohort_year) AS INTEGER) AS max_cohort_year,
       CAST(max(months_after) AS INTEGER) AS max_months_after
FROM mart_cohort_retention
