WITH records AS (SELECT teamid, yearid, max(w) AS team_w, max(l) AS team_l FROM teams GROUP BY ALL),
credited AS (
    SELECT teamid, yearid, sum(w)::BIGINT AS pitcher_w, sum(l)::BIGINT AS pitcher_l
    FROM pitching
    GROUP BY ALL
)
SELECT teamid, yearid, team_w, team_l, pitcher_w, pitcher_l,
       CASE WHEN pitcher_w + pitcher_l + team_w + team_l IS NULL THEN 'incomplete'
            WHEN team_w = pitcher_w AND team_l = pitcher_l THEN 'agrees'
            ELSE 'differs'
       END AS status
FROM records FULL JOIN credited USING (teamid, yearid)
WHERE teamid IS NOT NULL AND yearid IS NOT NULL
