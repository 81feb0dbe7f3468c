WITH counts AS (
    SELECT file_id, count(line_no) AS data_lines,
           count(*) FILTER (NOT header_fits OR len(fields) != 5) AS bad_columns,
           count(*) FILTER (list_contains(fields, '')) AS bad_nulls,
           count(*) FILTER (NOT accepted) AS bad_types,
           count(*) - count(DISTINCT (playerid, yearid, teamid)) AS bad_keys
    FROM salary_files LEFT JOIN (${delivered_lines}) USING (file_id)
    GROUP BY file_id
)
SELECT file_id, data_lines,
       CASE WHEN data_lines = 0 THEN 'empty' WHEN bad_columns > 0 THEN 'columns'
            WHEN bad_nulls > 0 THEN 'nulls' WHEN bad_types > 0 THEN 'types'
            WHEN bad_keys > 0 THEN 'keys' ELSE 'passed'
       END AS verdict,
       CASE verdict WHEN 'columns' THEN bad_columns WHEN 'nulls' THEN bad_nulls
                    WHEN 'types' THEN bad_types WHEN 'keys' THEN bad_keys ELSE 0
       END AS bad_lines
FROM counts
