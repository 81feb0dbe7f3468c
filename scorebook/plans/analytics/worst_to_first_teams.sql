WITH finishes AS (
    SELECT teamid, yearid,
           CASE WHEN bool_or(team_rank = 1) THEN 'first'
                WHEN bool_or(team_rank = last_rank) THEN 'worst'
           END AS finish
    FROM (${division_standings})
    GROUP BY teamid, yearid
)
SELECT later.teamid, later.yearid, earlier.finish || '_to_' || later.finish AS swing
FROM finishes earlier
JOIN finishes later ON later.teamid = earlier.teamid AND later.yearid = earlier.yearid::BIGINT + 1
WHERE earlier.finish != later.finish
