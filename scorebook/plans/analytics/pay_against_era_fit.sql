WITH points AS (
    SELECT yearid, 27 * sum(er) / sum(ipouts) AS x, ln(pay) AS y
    FROM pitching JOIN (${paid_seasons}) USING (playerid, yearid)
    WHERE er IS NOT NULL AND ipouts > 0
    GROUP BY playerid, yearid, pay
    HAVING sum(ipouts) >= 150
)
SELECT yearid, count(*) AS pitchers,
       if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
       if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x), NULL) AS correlation
FROM points
GROUP BY yearid
