-- Survey ids found in more than one staged survey row.
SELECT survey_responseid, count(*) AS occurrences
FROM stg_survey WHERE survey_responseid IS NOT NULL
GROUP BY survey_responseid HAVING count(*) > 1
