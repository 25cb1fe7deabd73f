-- The six highest-revenue known categories.
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, category ASC) AS INTEGER) AS rank,
           category, total_revenue
    FROM category_totals WHERE category IS DISTINCT FROM 'UNKNOWN')
WHERE rank <= 6
