SELECT playerid, yearid, coalesce(season_role, 'Other') AS season_role, max(salary) AS pay
FROM salaries LEFT JOIN (${player_season_roles}) USING (playerid, yearid)
WHERE salary > 0 AND playerid IS NOT NULL AND yearid IS NOT NULL
GROUP BY ALL
