SELECT playerid, yearid,
       coalesce(sum(g_p), 0)::BIGINT AS pitching_games,
       (coalesce(sum(g_1b), 0) + coalesce(sum(g_2b), 0) + coalesce(sum(g_3b), 0)
           + coalesce(sum(g_ss), 0))::BIGINT AS infield_games,
       CASE WHEN pitching_games > infield_games THEN 'Pitching'
            WHEN infield_games > 0 THEN 'Fielding'
            ELSE 'Other'
       END AS season_role,
       count(DISTINCT teamid) AS team_count
FROM appearances
WHERE playerid IS NOT NULL AND yearid IS NOT NULL
GROUP BY playerid, yearid
