WITH files AS (
    SELECT file_id, sent_at, regexp_split_to_array(csv_text, '\r?\n') AS lines FROM salary_files
),
numbered AS (
    SELECT file_id, sent_at, string_split(lines[1], ',') AS names, unnest(lines) AS line,
           generate_subscripts(lines, 1)::INT AS line_no
    FROM files
),
texts AS (
    SELECT file_id, sent_at, line_no, string_split(line, ',') AS fields,
           list_sort(names) = ['contractNo', 'playerID', 'salary', 'teamID', 'yearID']
               AS header_fits,
           fields[list_position(names, 'playerID')] AS playerid,
           fields[list_position(names, 'yearID')] AS year_text,
           fields[list_position(names, 'teamID')] AS teamid,
           fields[list_position(names, 'salary')] AS salary_text,
           fields[list_position(names, 'contractNo')] AS number_text
    FROM numbered
    WHERE line_no > 1 AND line != ''
)
SELECT file_id, sent_at, line_no, fields, header_fits, playerid, teamid,
       if(year_text SIMILAR TO '-?[0-9]+', try_cast(year_text AS INT), NULL) AS yearid,
       if(salary_text SIMILAR TO '-?[0-9]{1,15}(\.[0-9]+)?', try_cast(salary_text AS DOUBLE), NULL)
           AS salary,
       if(number_text SIMILAR TO '-?[0-9]+', try_cast(number_text AS BIGINT), NULL) AS contractno,
       header_fits AND len(fields) = 5 AND NOT list_contains(fields, '')
           AND yearid IS NOT NULL AND salary IS NOT NULL AND contractno IS NOT NULL AS accepted
FROM texts
