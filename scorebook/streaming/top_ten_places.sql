SELECT yearid, place::INT AS place, playerid, regular_era, regular_win_loss
FROM (${postseason_pitcher_ranking})
WHERE place <= 10
