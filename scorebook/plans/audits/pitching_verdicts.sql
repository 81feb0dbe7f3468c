SELECT playerid, yearid, teamid, stint, era, w, l,
       CASE WHEN playerid IS NULL OR yearid IS NULL OR teamid IS NULL OR stint IS NULL
                THEN 'null_key'
            WHEN era IS NULL OR w IS NULL OR l IS NULL THEN 'null_figure'
            WHEN count(DISTINCT (era, w, l)) OVER same_key > 1 THEN 'conflict'
            WHEN row_number() OVER same_key > 1 THEN 'repeat'
            ELSE 'clean'
       END AS verdict
FROM pitching
WINDOW same_key AS (PARTITION BY playerid, yearid, teamid, stint, era + w + l IS NULL)
