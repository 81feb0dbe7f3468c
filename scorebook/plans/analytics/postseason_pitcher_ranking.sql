WITH post AS (
    SELECT * FROM pitching_post WHERE era IS NOT NULL AND w IS NOT NULL AND l IS NOT NULL
),
regular_figures AS (
    SELECT yearid, playerid, avg(era) AS regular_era,
           sum(w) / nullif(sum(w) + sum(l), 0) AS regular_win_loss
    FROM pitching SEMI JOIN post USING (yearid, playerid, teamid)
    WHERE era IS NOT NULL AND w IS NOT NULL AND l IS NOT NULL
    GROUP BY yearid, playerid
),
post_figures AS (
    SELECT yearid, playerid, avg(era) AS post_era,
           sum(w) / nullif(sum(w) + sum(l), 0) AS post_win_loss
    FROM post
    GROUP BY yearid, playerid
)
SELECT yearid, playerid,
       row_number() OVER (
           PARTITION BY yearid
           ORDER BY round(regular_era, 9), regular_win_loss NULLS FIRST, playerid
       ) AS place,
       regular_era, regular_win_loss, post_era, post_win_loss
FROM regular_figures JOIN post_figures USING (yearid, playerid)
