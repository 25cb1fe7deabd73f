-- The survey field-metadata file as (field_name, field_label), two header lines skipped.
SELECT f[1] AS field_name, f[2] AS field_label
FROM (SELECT list_transform(
               string_split(array_to_string(list_transform(string_split(record, '"'),
                   lambda s, i: CASE WHEN i % 2 = 1 THEN replace(s, ',', chr(31)) ELSE s END), '"'), chr(31)),
               lambda f: nullif(CASE WHEN regexp_full_match(trim(f), '(?s)".*"') AND length(trim(f)) >= 2
                                     THEN replace(trim(f)[2:-2], '""', '"') ELSE trim(f) END, '')) AS f
      FROM (
    SELECT file_name, rs AS line_no, string_agg(line, chr(10) ORDER BY line_no) AS record,
           count(*) AS line_count
    FROM (SELECT *, max(CASE WHEN qb % 2 = 0 THEN line_no END)
                        OVER (PARTITION BY file_name ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS rs
          FROM (SELECT *, coalesce(sum(length(line) - length(replace(line, '"', '')))
                                   OVER (PARTITION BY file_name ORDER BY line_no
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS qb
                FROM (SELECT DISTINCT file_name, line_no, line FROM landing_lines
                      WHERE file_name = 'fields.csv')))
    GROUP BY file_name, rs)
      WHERE line_no > 2 AND NOT (line_count = 1 AND record = ''))
