WITH used AS (SELECT * FROM pitching WHERE er IS NOT NULL AND ipouts > 0),
stretches AS (
    SELECT season.playerid, season.yearid, count(DISTINCT used.yearid)::INT AS seasons,
           sum(ipouts)::BIGINT AS outs, 27 * sum(er) / sum(ipouts) AS rolling_era
    FROM (SELECT DISTINCT playerid, yearid FROM used) season
    JOIN used ON used.playerid = season.playerid
             AND used.yearid BETWEEN season.yearid::BIGINT - 2 AND season.yearid
    GROUP BY ALL
),
peaks AS (
    SELECT playerid, first(yearid ORDER BY rolling_era, yearid) AS peak_year
    FROM stretches
    WHERE seasons = 3
    GROUP BY playerid
)
SELECT stretches.*, coalesce(yearid = peak_year, false) AS peak
FROM stretches LEFT JOIN peaks USING (playerid)
