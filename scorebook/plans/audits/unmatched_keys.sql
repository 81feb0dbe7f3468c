WITH unmatched AS (
    SELECT 'salaries' AS table_name, playerid, yearid, NULL::VARCHAR AS teamid
    FROM salaries ANTI JOIN appearances USING (playerid, yearid)
    WHERE playerid IS NOT NULL AND yearid IS NOT NULL
    UNION ALL
    SELECT 'allstar_full', playerid, yearid, NULL
    FROM allstar_full ANTI JOIN appearances USING (playerid, yearid)
    WHERE playerid IS NOT NULL AND yearid IS NOT NULL
    UNION ALL
    SELECT 'hall_of_fame', playerid, NULL, NULL
    FROM hall_of_fame ANTI JOIN appearances USING (playerid)
    WHERE playerid IS NOT NULL
    UNION ALL
    SELECT 'pitching_post', playerid, yearid, teamid
    FROM pitching_post ANTI JOIN pitching USING (playerid, yearid, teamid)
    WHERE playerid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL
    UNION ALL
    SELECT 'pitching', NULL, yearid, teamid
    FROM pitching ANTI JOIN teams USING (yearid, teamid)
    WHERE yearid IS NOT NULL AND teamid IS NOT NULL
)
SELECT *, count(*) AS row_count FROM unmatched GROUP BY ALL
