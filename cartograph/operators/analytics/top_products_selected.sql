-- The ten highest-revenue rows of the top-products mart.
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, total_quantity DESC, product_key ASC,
                                            year ASC) AS INTEGER) AS rank,
           product_key, title, category, year, total_quantity, total_revenue
    FROM mart_top_products)
WHERE rank <= 10
