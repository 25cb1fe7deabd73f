-- Revenue per calendar month, twelve rows.
SELECT m.month, strftime(make_date(2000, m.month, 1), '%b') AS month_abbr, s.total_revenue
FROM (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)) m
LEFT JOIN (SELECT month, CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue
           FROM sales_slice GROUP BY month) s ON m.month = s.month
