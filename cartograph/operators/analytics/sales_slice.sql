-- State-month revenue rows with a first-of-month date and month abbreviation.
SELECT year, month, state_name, total_revenue, make_date(year, month, 1) AS month_start,
       strftime(make_date(year, month, 1), '%b') AS month_abbr
FROM mart_sales_by_state
