-- Slice rows of the top cohorts.
SELECT * FROM cohort_slice WHERE cohort_month IN (SELECT cohort_month FROM top_cohorts)
