SELECT playerid, min(yearid) AS induction_year
FROM hall_of_fame
WHERE inducted = 'Y' AND playerid IS NOT NULL
GROUP BY playerid
