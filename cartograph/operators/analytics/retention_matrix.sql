-- Text matrix of active buyers and retention for the top cohorts, months 0 to 12.
SELECT t.cohort_label,
       coalesce(max(CASE WHEN c.months_after = 0 THEN printf('%d users (%.1f%%)', c.active_users, c.retention_pct) END), '0 users (0.0%)') AS month_0,
       coalesce(max(CASE WHEN c.months_after = 1 THEN printf('%d users (%.1f%%)', c.active_users, c.retention_pct) END), '0 users (0.0%)') AS month_1,
       coalesce(max(CASE WHEN c.months_after = 2 THEN printf('%d users (%.1f%%)', c.active_users, c.retention_pct) END), '0 users (0.0%)') AS month_2,
       coalesce(max(CASE WHEN c.months_after = 3 THEN printf('%d users (%.1f%%)', c.active_users, c.retention_pct) END), '0 users (0.0%)') AS month_3,
       coalesce(max(CASE WHEN c.months_after = 4 THEN printf('%d users (%.1f%%)', c.active_users, c.retention_pct) END), '0 users (0.0%)') AS month_4,
       coalesce(max(CASE WHEN c.months_after = 5 THEN printf('%d users (%.1f%%)', c.active_users, c.retention_pct) END), '0 users (0.0%)') AS month_5,
       coalesce(max(CASE WHEN c.months_after = 6 THEN printf('%d users (%.1f%%)', c.active_users, c.retention_pct) END), '0 users (0.0%)') AS month_6,
       coalesce(max(CASE WHEN c.months_after = 7 THEN printf('%d users (%.1f%%)', c.active_users, c.retention_pct) END), '0 users (0.0%)') AS month_7,
       coalesce(max(CASE WHEN c.months_after = 8 THEN printf('%d users (%.1f%%)', c.active_users, c.retention_pct) END), '0 users (0.0%)') AS month_8,
       coalesce(max(CASE WHEN c.months_after = 9 THEN printf('%d users (%.1f%%)', c.active_users, c.retention_pct) END), '0 users (0.0%)') AS month_9,
       coalesce(max(CASE WHEN c.months_after = 10 THEN printf('%d users (%.1f%%)', c.active_users, c.retention_pct) END), '0 users (0.0%)') AS month_10,
       coalesce(max(CASE WHEN c.months_after = 11 THEN printf('%d users (%.1f%%)', c.active_users, c.retention_pct) END), '0 users (0.0%)') AS month_11,
       coalesce(max(CASE WHEN c.months_after = 12 THEN printf('%d users (%.1f%%)', c.active_users, c.retention_pct) END), '0 users (0.0%)') AS month_12
FROM top_cohorts t LEFT JOIN retention_curves c ON t.cohort_month = c.cohort_month
GROUP BY t.cohort_month, t.cohort_label
