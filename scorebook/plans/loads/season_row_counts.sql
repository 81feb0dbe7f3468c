SELECT 'salaries' AS table_name, yearid, count(*) AS row_count, count(DISTINCT t) AS distinct_rows
FROM salaries t GROUP BY yearid
UNION ALL
SELECT 'appearances', yearid, count(*), count(DISTINCT t) FROM appearances t GROUP BY yearid
UNION ALL
SELECT 'hall_of_fame', yearid, count(*), count(DISTINCT t) FROM hall_of_fame t GROUP BY yearid
UNION ALL
SELECT 'allstar_full', yearid, count(*), count(DISTINCT t) FROM allstar_full t GROUP BY yearid
UNION ALL
SELECT 'pitching', yearid, count(*), count(DISTINCT t) FROM pitching t GROUP BY yearid
UNION ALL
SELECT 'pitching_post', yearid, count(*), count(DISTINCT t) FROM pitching_post t GROUP BY yearid
UNION ALL
SELECT 'teams', yearid, count(*), count(DISTINCT t) FROM teams t GROUP BY yearid
