SELECT yearid, lgid, divid, teamid, min(team_rank) AS team_rank, max(ab) AS ab,
       count(*) OVER division AS division_teams, max(min(team_rank)) OVER division AS last_rank
FROM teams
WHERE COLUMNS(['yearid', 'lgid', 'divid', 'teamid', 'team_rank', 'ab']) IS NOT NULL
GROUP BY yearid, lgid, divid, teamid
WINDOW division AS (PARTITION BY yearid, lgid, divid)
