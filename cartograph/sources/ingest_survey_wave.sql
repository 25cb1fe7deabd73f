-- Raw survey rows of the landed survey_wave* CSV files (records with 23 fields).
SELECT f[1] AS survey_responseid,
       f[2] AS q_demos_age,
       f[3] AS q_demos_hispanic,
       f[4] AS q_demos_race,
       f[5] AS q_demos_education,
       f[6] AS q_demos_income,
       f[7] AS q_demos_gender,
       f[8] AS q_sexual_orientation,
       f[9] AS q_demos_state,
       f[10] AS q_amazon_use_howmany,
       f[11] AS q_amazon_use_hh_size,
       f[12] AS q_amazon_use_how_oft,
       f[13] AS q_substance_use_cigarettes,
       f[14] AS q_substance_use_marijuana,
       f[15] AS q_substance_use_alcohol,
       f[16] AS q_personal_diabetes,
       f[17] AS q_personal_wheelchair,
       f[18] AS q_life_changes,
       f[19] AS q_sell_your_data,
       f[20] AS q_sell_consumer_data,
       f[21] AS q_small_biz_use,
       f[22] AS q_census_use,
       f[23] AS q_research_society,
       file_name, CAST(line_no AS INTEGER) AS line_no
FROM (SELECT file_name, line_no, list_transform(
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
                      WHERE starts_with(file_name, 'survey_wave'))))
    GROUP BY file_name, rs)
      WHERE line_no > 1 AND NOT (line_count = 1 AND record = ''))
WHERE len(f) = 23
