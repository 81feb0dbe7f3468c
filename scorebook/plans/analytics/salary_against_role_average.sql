SELECT playerid, yearid, season_role, pay,
       avg(pay) OVER (PARTITION BY yearid, season_role) AS peer_mean,
       pay / peer_mean AS pay_ratio,
       cume_dist() OVER (PARTITION BY yearid, season_role ORDER BY pay) AS share_at_or_below
FROM (${paid_seasons})
