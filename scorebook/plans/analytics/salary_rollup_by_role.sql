WITH deals AS (
    SELECT playerid, yearid, lgid, teamid, max(salary) AS worth
    FROM salaries
    WHERE salary > 0 AND lgid IS NOT NULL AND teamid IS NOT NULL
    GROUP BY ALL
)
SELECT CASE WHEN teamid IS NOT NULL THEN 'team' WHEN lgid IS NOT NULL THEN 'league'
            WHEN yearid IS NOT NULL THEN 'year' ELSE 'all'
       END AS grain,
       yearid, lgid, teamid, count(*) AS deals,
       coalesce(sum(worth) FILTER (season_role = 'Fielding'), 0) AS fielding,
       coalesce(sum(worth) FILTER (season_role = 'Pitching'), 0) AS pitching,
       coalesce(sum(worth) FILTER (season_role = 'Other'), 0) AS other
FROM deals JOIN (${paid_seasons}) USING (playerid, yearid)
GROUP BY ROLLUP (yearid, lgid, teamid)
HAVING count(*) > 0
