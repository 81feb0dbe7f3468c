SELECT yearid,
       count(*) FILTER (season_role = 'Fielding') AS fielders,
       count(*) FILTER (season_role = 'Pitching') AS pitchers,
       avg(pay) FILTER (season_role = 'Fielding') AS fielding_pay,
       avg(pay) FILTER (season_role = 'Pitching') AS pitching_pay
FROM (${paid_seasons})
GROUP BY yearid
