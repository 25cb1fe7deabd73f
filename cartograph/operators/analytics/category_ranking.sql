-- Every category by revenue, the unknown category last and labelled.
SELECT CAST(row_number() OVER (ORDER BY coalesce(category = 'UNKNOWN', FALSE), total_revenue DESC,
                                        category ASC) AS INTEGER) AS rank,
       category,
       CASE WHEN category = 'UNKNOWN' THEN 'Unknown (Unclassified)' ELSE category END AS category_label,
       total_revenue
FROM category_totals
