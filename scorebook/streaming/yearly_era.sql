SELECT yearid, avg(era) AS avg_era FROM pitching GROUP BY yearid
