WITH deciding AS (${deciding_changes})
SELECT *, NULL::BIGINT AS change_id
FROM pitching ANTI JOIN deciding USING (playerid, yearid, teamid, stint)
UNION ALL
SELECT playerid, yearid, teamid, lgid, stint, w, l, g, ipouts, er, bb, so, era, change_id
FROM deciding
WHERE op = 'U'
