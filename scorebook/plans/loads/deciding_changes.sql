SELECT *
FROM pitching_feed
WHERE op IN ('U', 'D')
  AND playerid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL AND stint IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY playerid, yearid, teamid, stint ORDER BY changed_at DESC, change_id DESC
) = 1
