-- Sorted filter choices: years, state names, income brackets.
SELECT kind, value, CAST(row_number() OVER (PARTITION BY kind ORDER BY num, value) AS INTEGER) AS sort_order
FROM (SELECT DISTINCT 'year' AS kind, CAST(year AS VARCHAR) AS value, CAST(year AS BIGINT) AS num
      FROM mart_sales_by_state WHERE year IS NOT NULL
      UNION ALL
      SELECT DISTINCT 'state', state_name, NULL FROM mart_sales_by_state WHERE state_name IS NOT NULL
      UNION ALL
      SELECT DISTINCT 'income_bracket', income_bracket, NULL FROM mart_customer_segments
      WHERE income_bracket IS NOT NULL)
