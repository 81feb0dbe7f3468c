WITH inductees AS (${induction_years}),
games AS (SELECT playerid, yearid FROM allstar_full WHERE gp = 1),
counts AS (SELECT playerid, count(yearid) AS played FROM games GROUP BY playerid),
eras AS (
    SELECT playerid, avg(era) AS mean_era
    FROM games JOIN pitching USING (playerid, yearid)
    GROUP BY playerid
)
SELECT playerid AS Player, mean_era AS ERA, played AS All_Star_Appearances,
       induction_year AS Hall_of_Fame_Induction_Year
FROM inductees JOIN counts USING (playerid) JOIN eras USING (playerid)
