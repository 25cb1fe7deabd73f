-- Revenue of each first-purchase-month cohort in each later month, over its cohort-month revenue.
SELECT cohort_month, CAST(year(cohort_month) AS INTEGER) AS cohort_year, months_after, active_users,
       revenue, cohort_revenue,
       CASE WHEN cohort_revenue > 0
            THEN ((2000 * CAST(revenue * 100 AS BIGINT) + CAST(cohort_revenue * 100 AS BIGINT))
                  // (2 * CAST(cohort_revenue * 100 AS BIGINT))) / 10.0 END AS revenue_retention_pct
FROM (SELECT *, max(CASE WHEN months_after = 0 THEN revenue END)
                    OVER (PARTITION BY cohort_month) AS cohort_revenue
      FROM (SELECT cohort_month, months_after, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
                   count(*) AS active_users
            FROM (SELECT user_key, m, revenue, min(m) OVER (PARTITION BY user_key) AS cohort_month,
                         CAST(datediff('month', min(m) OVER (PARTITION BY user_key), m) AS INTEGER)
                             AS months_after
                  FROM (SELECT user_key, CAST(date_trunc('month', date_key) AS DATE) AS m,
                               sum(order_value) AS revenue
                        FROM fct_orders GROUP BY 1, 2))
            GROUP BY 1, 2))
WHERE cohort_month IN (SELECT date_key FROM dim_date)
