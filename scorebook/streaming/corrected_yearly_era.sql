SELECT yearid, count(*) AS stints, avg(era) AS avg_era
FROM (${deciding_changes})
WHERE op = 'U'
GROUP BY yearid
