-- The five lowest-revenue categories.
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY total_revenue ASC, category ASC) AS INTEGER) AS rank,
           category, total_revenue
    FROM category_totals)
WHERE rank <= 5
