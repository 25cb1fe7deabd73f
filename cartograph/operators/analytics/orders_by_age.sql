-- Line count per year and age group.
SELECT year, age_group, CAST(sum(orders_count) AS BIGINT) AS orders_count
FROM segment_slice WHERE age_group IS NOT NULL GROUP BY year, age_group
