SELECT category, month, revenue,
       CASE WHEN abs(trend) < 0.000001 THEN 0 ELSE trend END AS trend,
       CASE WHEN abs(effect) < 0.000001 THEN 0 ELSE effect END AS seasonal_effect
FROM (
    SELECT l.*, e.effect,
           CASE WHEN e.effect IS NOT NULL THEN median(l.revenue::double - e.effect) OVER (
               PARTITION BY l.category ORDER BY l.month ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING) END AS trend
    FROM category_levels l
    LEFT JOIN (
        SELECT category, season, effect - avg(effect) OVER (PARTITION BY category) AS effect
        FROM (
            SELECT category, month(month) AS season, median(revenue::double - level) AS effect
            FROM category_levels WHERE length >= 24 GROUP BY ALL)
    ) e ON e.category IS NOT DISTINCT FROM l.category AND e.season = month(l.month))
