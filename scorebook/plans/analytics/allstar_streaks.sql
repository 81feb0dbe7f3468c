WITH seasons AS (
    SELECT playerid, yearid, count(*) AS games,
           lag(yearid) OVER (PARTITION BY playerid ORDER BY yearid)
               IS DISTINCT FROM yearid::BIGINT - 1 AS starts
    FROM allstar_full
    WHERE gp = 1 AND playerid IS NOT NULL AND yearid IS NOT NULL
    GROUP BY playerid, yearid
),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY playerid ORDER BY yearid) AS streak FROM seasons
)
SELECT playerid, min(yearid) AS first_year, max(yearid) AS last_year, count(*) AS seasons,
       sum(games)::BIGINT AS games
FROM numbered
GROUP BY playerid, streak
