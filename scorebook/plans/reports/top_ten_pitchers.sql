SELECT yearid AS "Year", playerid AS Player,
       avg(regular_era) OVER season AS Regular_Season_ERA,
       avg(regular_win_loss) OVER season AS Regular_Season_Win_Loss,
       avg(post_era) OVER season AS Post_Season_ERA,
       avg(post_win_loss) OVER season AS Post_Season_Win_Loss
FROM (${postseason_pitcher_ranking})
WHERE place <= 10
WINDOW season AS (PARTITION BY yearid)
