-- Yearly revenue of the fifteen highest-revenue states.
SELECT r.state_rank, p.state_name, p.year, CAST(p.total_revenue AS DECIMAL(38,2)) AS total_revenue,
       r.state_total
FROM (SELECT state_name, year, sum(total_revenue) AS total_revenue FROM sales_slice GROUP BY 1, 2) p
JOIN (SELECT state_name, state_total,
             CAST(row_number() OVER (ORDER BY state_total DESC, state_name ASC) AS INTEGER) AS state_rank
      FROM (SELECT state_name, CAST(sum(total_revenue) AS DECIMAL(38,2)) AS state_total
            FROM sales_slice GROUP BY 1)) r ON p.state_name = r.state_name
WHERE r.state_rank <= 15
