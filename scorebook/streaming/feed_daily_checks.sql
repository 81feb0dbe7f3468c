SELECT changed_at::DATE AS change_day, count(*) AS deliveries, count(DISTINCT change_id) AS changes,
       count(DISTINCT change_id)
           FILTER (playerid IS NULL OR yearid IS NULL OR teamid IS NULL OR stint IS NULL)
           AS null_keys,
       count(DISTINCT change_id) FILTER (op IS NULL OR op NOT IN ('U', 'D')) AS bad_ops,
       count(DISTINCT change_id)
           FILTER (op = 'U' AND (era IS NULL OR w IS NULL OR l IS NULL)) AS null_figures,
       count(DISTINCT change_id) FILTER (logged_at - changed_at > INTERVAL 24 HOURS) AS late_changes
FROM pitching_feed
GROUP BY change_day
