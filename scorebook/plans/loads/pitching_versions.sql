WITH effective AS (
    SELECT *
    FROM pitching_feed
    WHERE op IN ('U', 'D')
      AND playerid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL AND stint IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY playerid, yearid, teamid, stint, changed_at ORDER BY change_id DESC
    ) = 1
),
versions AS (
    SELECT *, NULL::BIGINT AS change_id, NULL::TIMESTAMP AS valid_from FROM pitching
    UNION ALL
    SELECT playerid, yearid, teamid, lgid, stint, w, l, g, ipouts, er, bb, so, era,
           change_id, changed_at
    FROM effective
    WHERE op = 'U'
)
SELECT *, (
    SELECT min(later.changed_at)
    FROM effective later
    WHERE later.playerid = versions.playerid AND later.yearid = versions.yearid
      AND later.teamid = versions.teamid AND later.stint = versions.stint
      AND (versions.valid_from IS NULL OR later.changed_at > versions.valid_from)
) AS valid_to
FROM versions
