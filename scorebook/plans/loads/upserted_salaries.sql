WITH winners AS (
    SELECT playerid, yearid, teamid, salary
    FROM (${delivered_lines})
    WHERE accepted
    QUALIFY row_number() OVER (
        PARTITION BY playerid, yearid, teamid ORDER BY sent_at DESC, file_id DESC, line_no DESC
    ) = 1
)
SELECT playerid, yearid, teamid, salary, 'kept' AS origin
FROM salaries ANTI JOIN winners USING (playerid, yearid, teamid)
UNION ALL
SELECT *, 'updated' FROM winners SEMI JOIN salaries USING (playerid, yearid, teamid)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN salaries USING (playerid, yearid, teamid)
