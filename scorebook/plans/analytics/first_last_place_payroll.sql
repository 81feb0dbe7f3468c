WITH deals AS (
    SELECT teamid, yearid, playerid, max(salary) AS worth
    FROM salaries
    WHERE salary > 0 AND playerid IS NOT NULL
    GROUP BY ALL
),
payrolls AS (SELECT teamid, yearid, sum(worth) AS payroll FROM deals GROUP BY ALL)
SELECT yearid,
       CASE WHEN team_rank = 1 THEN 'first' WHEN team_rank = last_rank THEN 'last' ELSE 'middle' END
           AS finish,
       count(*) AS team_count, count(payroll) AS paid_teams, avg(payroll) AS mean_payroll,
       avg(ab) AS mean_ab
FROM (${division_standings}) LEFT JOIN payrolls USING (teamid, yearid)
GROUP BY ALL
