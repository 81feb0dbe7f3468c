WITH used AS (SELECT * FROM pitching WHERE playerid IS NOT NULL AND yearid IS NOT NULL),
careers AS (
    SELECT playerid, min(yearid) AS first_year, max(yearid) AS last_year,
           count(DISTINCT yearid) AS seasons,
           coalesce(sum(w), 0)::BIGINT AS wins, coalesce(sum(l), 0)::BIGINT AS losses,
           27 * sum(er) FILTER (ipouts > 0)
               / sum(ipouts) FILTER (er IS NOT NULL AND ipouts > 0) AS era
    FROM used
    GROUP BY playerid
),
paths AS (
    SELECT playerid, string_agg(teamid, '>' ORDER BY arrived, teamid) AS team_path
    FROM (SELECT playerid, teamid, min(yearid) AS arrived FROM used GROUP BY ALL)
    GROUP BY playerid
),
post AS (
    SELECT playerid, 27 * sum(er) / sum(ipouts) AS post_era
    FROM pitching_post
    WHERE yearid IS NOT NULL AND er IS NOT NULL AND ipouts > 0
    GROUP BY playerid
)
SELECT playerid, first_year, last_year, seasons, team_path, wins, losses,
       wins / nullif(wins + losses, 0) AS win_loss, era, post_era
FROM careers JOIN paths USING (playerid) LEFT JOIN post USING (playerid)
