-- Share of each first-purchase-month cohort active in each later month.
SELECT a.cohort_month, CAST(year(a.cohort_month) AS INTEGER) AS cohort_year, a.months_after, a.active_users,
       z.cohort_size,
       ((2000 * a.active_users + z.cohort_size) // (2 * z.cohort_size)) / 10.0 AS retention_pct
FROM (SELECT cohort_month, months_after, count(*) AS active_users
      FROM (SELECT user_key, m, min(m) OVER (PARTITION BY user_key) AS cohort_month,
                   CAST(datediff('month', min(m) OVER (PARTITION BY user_key), m) AS INTEGER) AS months_after
            FROM (SELECT DISTINCT user_key, CAST(date_trunc('month', date_key) AS DATE) AS m
                  FROM fct_orders))
      GROUP BY 1, 2) a
JOIN (SELECT cohort_month, count(*) AS cohort_size
      FROM (SELECT user_key, CAST(date_trunc('month', min(date_key)) AS DATE) AS cohort_month
            FROM fct_orders GROUP BY 1)
      GROUP BY 1) z ON a.cohort_month = z.cohort_month
WHERE a.cohort_month IN (SELECT date_key FROM dim_date)
