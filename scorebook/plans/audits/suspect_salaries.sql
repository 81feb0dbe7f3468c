WITH usual AS (
    SELECT playerid, list_sort(list(salary))[(count(*) + 1) // 2] AS usual_salary
    FROM salaries
    WHERE salary > 0
    GROUP BY playerid
)
SELECT playerid, yearid, teamid, salary, usual_salary,
       CASE WHEN salary <= 0 THEN 'not_positive'
            WHEN salary > 20 * usual_salary THEN 'high'
            WHEN 20 * salary < usual_salary THEN 'low'
       END AS reason
FROM salaries LEFT JOIN usual USING (playerid)
WHERE playerid IS NOT NULL AND reason IS NOT NULL
