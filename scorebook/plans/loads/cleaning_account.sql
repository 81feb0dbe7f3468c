WITH all_rows AS (
    SELECT 'salaries' AS table_name, *,
           playerid IS NULL OR teamid IS NULL AS lacks_key
    FROM salaries
    UNION ALL BY NAME
    SELECT 'appearances' AS table_name, *,
           playerid IS NULL OR teamid IS NULL AS lacks_key
    FROM appearances
    UNION ALL BY NAME
    SELECT 'hall_of_fame' AS table_name, *,
           playerid IS NULL OR votedby IS NULL AS lacks_key
    FROM hall_of_fame
    UNION ALL BY NAME
    SELECT 'allstar_full' AS table_name, *,
           playerid IS NULL OR gamenum IS NULL AS lacks_key
    FROM allstar_full
    UNION ALL BY NAME
    SELECT 'pitching' AS table_name, *,
           playerid IS NULL OR teamid IS NULL OR stint IS NULL AS lacks_key
    FROM pitching
    UNION ALL BY NAME
    SELECT 'pitching_post' AS table_name, *,
           playerid IS NULL OR teamid IS NULL OR series IS NULL AS lacks_key
    FROM pitching_post
    UNION ALL BY NAME
    SELECT 'teams' AS table_name, *, teamid IS NULL AS lacks_key FROM teams
),
unified AS (
    SELECT all_rows.* REPLACE (coalesce(usual_id, all_rows.playerid) AS playerid),
           usual_id != all_rows.playerid AS is_respelled
    FROM all_rows LEFT JOIN (${player_id_variants}) variants USING (playerid)
),
different AS (
    SELECT * EXCLUDE (is_respelled),
           count(*) AS equal_rows, count(*) FILTER (is_respelled) AS respelled
    FROM unified
    GROUP BY ALL
),
judged AS (
    SELECT *, CASE WHEN lacks_key OR yearid IS NULL THEN 'null_key'
                   WHEN playerid IN ('unknown', '') THEN 'unidentified'
                   ELSE 'kept'
              END AS verdict
    FROM different
)
SELECT table_name, yearid,
       sum(equal_rows)::BIGINT AS source_rows,
       sum(if(verdict = 'null_key', equal_rows, 0))::BIGINT AS null_key_rows,
       sum(if(verdict = 'unidentified', equal_rows, 0))::BIGINT AS unidentified_rows,
       sum(if(verdict = 'kept', equal_rows - 1, 0))::BIGINT AS copy_rows,
       count(*) FILTER (verdict = 'kept') AS kept_rows,
       sum(respelled)::BIGINT AS respelled_rows,
       count(DISTINCT playerid) FILTER (verdict = 'kept') AS players
FROM judged
GROUP BY table_name, yearid
