WITH standings AS (${division_standings})
SELECT yearid, lgid, divid, teamid, 'first' AS finish, team_rank, ab, division_teams
FROM standings
WHERE team_rank = 1
UNION ALL
SELECT yearid, lgid, divid, teamid, 'last', team_rank, ab, division_teams
FROM standings
WHERE team_rank = last_rank
