WITH report_rows AS (
    SELECT 1 AS run_order, "Year" AS season, NULL::VARCHAR AS id, [Fielding, Pitching] AS figures
    FROM (${average_salaries})
    UNION ALL
    SELECT 2, NULL, Player, [ERA, All_Star_Appearances, Hall_of_Fame_Induction_Year]
    FROM (${hall_of_fame_pitchers})
    UNION ALL
    SELECT 3, "Year", Player,
           [Regular_Season_ERA, Regular_Season_Win_Loss, Post_Season_ERA, Post_Season_Win_Loss]
    FROM (${top_ten_pitchers})
    UNION ALL
    SELECT 4, "Year", Team_ID, [length(Team_ID), "Year", "Rank", At_Bats]
    FROM (${first_last_place})
),
faults AS (
    SELECT run_order, count(*) AS row_count,
           sum(len(figures) - list_count(figures)) AS null_cells,
           count(*) - count(DISTINCT (season, id)) AS repeated_keys
    FROM report_rows
    GROUP BY run_order
)
SELECT run_order, report, coalesce(row_count, 0) AS row_count,
       coalesce(null_cells, 0)::BIGINT AS null_cells, coalesce(repeated_keys, 0) AS repeated_keys
FROM (VALUES (1, 'AverageSalaries'), (2, 'HallOfFameAllStarPitchers'), (3, 'Pitching'),
             (4, 'Rankings')) reports(run_order, report)
LEFT JOIN faults USING (run_order)
