WITH keyed AS (
    SELECT 'salaries' AS table_name, playerid, yearid, teamid, NULL::VARCHAR AS detail,
           count(*) AS row_count, count(DISTINCT t) AS versions
    FROM salaries t GROUP BY playerid, yearid, teamid
    UNION ALL
    SELECT 'appearances', playerid, yearid, teamid, NULL, count(*), count(DISTINCT t)
    FROM appearances t GROUP BY playerid, yearid, teamid
    UNION ALL
    SELECT 'pitching', playerid, yearid, teamid, stint::VARCHAR, count(*), count(DISTINCT t)
    FROM pitching t GROUP BY playerid, yearid, teamid, stint
    UNION ALL
    SELECT 'pitching_post', playerid, yearid, teamid, series, count(*), count(DISTINCT t)
    FROM pitching_post t GROUP BY playerid, yearid, teamid, series
    UNION ALL
    SELECT 'allstar_full', playerid, yearid, NULL, gamenum::VARCHAR, count(*), count(DISTINCT t)
    FROM allstar_full t GROUP BY playerid, yearid, gamenum
    UNION ALL
    SELECT 'hall_of_fame', playerid, yearid, NULL, votedby, count(*), count(DISTINCT t)
    FROM hall_of_fame t GROUP BY playerid, yearid, votedby
    UNION ALL
    SELECT 'teams', NULL, yearid, teamid, NULL, count(*), count(DISTINCT t)
    FROM teams t GROUP BY yearid, teamid
)
SELECT * FROM keyed WHERE row_count > 1
