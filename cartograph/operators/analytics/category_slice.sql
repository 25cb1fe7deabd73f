-- Category mart rows of the selected years.
SELECT year, month, category, total_revenue, orders_count FROM mart_sales_by_category
