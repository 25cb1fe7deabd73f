-- The curve point at the largest offset, earliest cohort first.
SELECT * FROM retention_curves ORDER BY months_after DESC, cohort_month ASC LIMIT 1
