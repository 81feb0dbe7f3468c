WITH roles AS (${appearance_roles})
SELECT yearid AS "Year",
       avg(salary) FILTER (WHERE role = 'Fielding') AS Fielding,
       avg(salary) FILTER (WHERE role = 'Pitching') AS Pitching
FROM salaries JOIN roles USING (playerid, yearid)
WHERE role IS NOT NULL
GROUP BY yearid
