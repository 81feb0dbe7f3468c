WITH used AS (
    SELECT * FROM pitching
    WHERE COLUMNS(['playerid', 'yearid', 'lgid', 'er']) IS NOT NULL AND ipouts > 0
),
qualified AS (
    SELECT yearid, lgid, playerid, sum(ipouts)::BIGINT AS outs, 27 * sum(er) / sum(ipouts) AS era
    FROM used
    GROUP BY ALL
    HAVING outs >= 150
),
leagues AS (SELECT yearid, lgid, 27 * sum(er) / sum(ipouts) AS league_era FROM used GROUP BY ALL)
SELECT yearid, lgid, playerid, rank() OVER (PARTITION BY yearid, lgid ORDER BY era)::INT AS place,
       outs, era, league_era
FROM qualified JOIN leagues USING (yearid, lgid)
QUALIFY place <= 10
