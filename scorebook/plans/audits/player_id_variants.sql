WITH spellings AS (
    SELECT playerid,
           translate(trim(playerid, ' '),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain_id,
           count(*) AS row_count
    FROM (
        SELECT playerid FROM salaries UNION ALL SELECT playerid FROM appearances
        UNION ALL SELECT playerid FROM hall_of_fame UNION ALL SELECT playerid FROM allstar_full
        UNION ALL SELECT playerid FROM pitching UNION ALL SELECT playerid FROM pitching_post
    )
    GROUP BY playerid
)
SELECT *, first(playerid) OVER (PARTITION BY plain_id ORDER BY row_count DESC, playerid) AS usual_id
FROM spellings
WHERE plain_id != ''
QUALIFY count(*) OVER (PARTITION BY plain_id) > 1
