WITH merged AS (${upserted_salaries}),
report AS (WITH salaries AS (FROM merged) FROM (${average_salaries}))
SELECT *, "Year" IN (SELECT yearid FROM (${accepted_lines})) AS refreshed
FROM report
