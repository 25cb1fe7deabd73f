-- Raw census payload rows: each year's latest response, header dropped,
-- every other element as compact JSON text; a malformed body gives no rows.
SELECT survey_year, CAST(element AS VARCHAR) AS json_payload
FROM (
    SELECT survey_year, unnest(elements[2:]) AS element
    FROM (
        SELECT survey_year,
               CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
                    THEN json_extract(body, '$[*]') END AS elements
        FROM census_responses
        QUALIFY row_number() OVER (PARTITION BY survey_year ORDER BY fetched_at DESC) = 1
    )
    WHERE elements IS NOT NULL
      AND coalesce(list_bool_and(list_transform(elements, lambda e: json_type(e) = 'ARRAY')), TRUE)
)
