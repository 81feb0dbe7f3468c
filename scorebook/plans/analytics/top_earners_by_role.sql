SELECT yearid, season_role,
       row_number() OVER (PARTITION BY yearid, season_role ORDER BY pay DESC, playerid)::INT
           AS place,
       playerid, pay,
       EXISTS (
           FROM allstar_full game
           WHERE game.playerid = paid.playerid AND game.yearid = paid.yearid AND gp = 1
       ) AS allstar
FROM (${paid_seasons}) paid
WHERE season_role IN ('Pitching', 'Fielding')
QUALIFY place <= 10
