WITH used AS (
    SELECT playerid, yearid, era,
           EXISTS (
               FROM allstar_full game
               WHERE game.playerid = pitching.playerid AND game.yearid = pitching.yearid AND gp = 1
           ) AS star
    FROM pitching
    WHERE playerid IS NOT NULL AND yearid IS NOT NULL AND era IS NOT NULL
)
SELECT playerid,
       count(DISTINCT yearid) FILTER (star) AS star_years,
       count(DISTINCT yearid) FILTER (NOT star) AS other_years,
       avg(era) FILTER (star) AS star_era, avg(era) FILTER (NOT star) AS other_era,
       playerid IN (SELECT playerid FROM (${induction_years})) AS inducted
FROM used
GROUP BY playerid
HAVING star_years > 0
