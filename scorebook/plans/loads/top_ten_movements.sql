WITH merged AS (${merged_pitching}),
earlier AS (${top_ten_pitchers}),
later AS (WITH pitching AS (FROM merged) FROM (${top_ten_pitchers}))
SELECT "Year" AS yearid, Player AS playerid,
       CASE WHEN earlier.Player IS NULL THEN 'entered'
            WHEN later.Player IS NULL THEN 'left'
            ELSE 'stayed'
       END AS movement,
       earlier.Regular_Season_ERA AS old_era, later.Regular_Season_ERA AS new_era
FROM earlier FULL JOIN later USING ("Year", Player)
