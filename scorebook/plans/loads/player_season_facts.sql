WITH seasons AS (
    SELECT playerid AS player, yearid AS season FROM appearances
    UNION SELECT playerid, yearid FROM salaries
    UNION SELECT playerid, yearid FROM pitching
    UNION SELECT playerid, yearid FROM pitching_post
    UNION SELECT playerid, yearid FROM allstar_full
)
SELECT player AS playerid, season AS yearid,
       (SELECT sum(g_all) FROM appearances WHERE playerid = player AND yearid = season)::BIGINT
           AS games,
       (SELECT max(salary) FROM salaries WHERE playerid = player AND yearid = season AND salary > 0)
           AS pay,
       (SELECT avg(era) FROM pitching WHERE playerid = player AND yearid = season) AS regular_era,
       (SELECT avg(era) FROM pitching_post WHERE playerid = player AND yearid = season) AS post_era,
       (SELECT count(*) FROM allstar_full WHERE playerid = player AND yearid = season AND gp = 1)
           AS allstar_games,
       EXISTS (
           FROM appearances a JOIN teams t USING (teamid, yearid)
           WHERE a.playerid = player AND a.yearid = season AND t.team_rank = 1
       ) AS on_first_place_team,
       (SELECT min(yearid) FROM hall_of_fame WHERE playerid = player AND inducted = 'Y')
           AS induction_year
FROM seasons
WHERE player IS NOT NULL AND season IS NOT NULL
