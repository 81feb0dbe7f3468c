WITH seasons AS (
    SELECT playerid, yearid, min(teamid) AS teamid, pay
    FROM salaries JOIN (${paid_seasons}) USING (playerid, yearid)
    WHERE salary = pay
    GROUP BY ALL
)
SELECT *, lag(yearid) OVER career AS previous_year, lag(pay) OVER career AS previous_pay,
       pay / previous_pay AS growth, teamid != lag(teamid) OVER career AS moved
FROM seasons
WINDOW career AS (PARTITION BY playerid ORDER BY yearid)
