-- Headline sales figures of the selection.
SELECT (SELECT CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(38,2)) FROM sales_slice) AS total_revenue,
       (SELECT avg(CAST(m AS DOUBLE))
        FROM (SELECT sum(total_revenue) AS m FROM sales_slice GROUP BY year, month)) AS avg_monthly_revenue,
       (SELECT count(DISTINCT state_name) FROM sales_slice) AS states_count
