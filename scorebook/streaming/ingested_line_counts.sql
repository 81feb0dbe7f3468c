SELECT file_id, count(*) FILTER (accepted) AS accepted_lines,
       count(*) FILTER (NOT accepted) AS quarantined_lines,
       max(salary) FILTER (accepted) AS top_salary
FROM (${delivered_lines})
GROUP BY file_id
