WITH report_rows AS (
    SELECT 'AverageSalaries' AS report, ["Year"::VARCHAR] AS key_values,
           ['Year', 'Fielding', 'Pitching'] AS headings, ["Year", Fielding, Pitching] AS cells
    FROM (${average_salaries})
    UNION ALL
    SELECT 'HallOfFameAllStarPitchers', [Player],
           ['Player', 'ERA', '# All Star Appearances', 'Hall of Fame Induction Year'],
           [length(Player), ERA, All_Star_Appearances, Hall_of_Fame_Induction_Year]
    FROM (${hall_of_fame_pitchers})
    UNION ALL
    SELECT 'Pitching', ["Year"::VARCHAR, Player],
           ['Regular Season ERA', 'Regular Season Win/Loss',
            'Post-season ERA', 'Post-season Win/Loss'],
           [Regular_Season_ERA, Regular_Season_Win_Loss, Post_Season_ERA, Post_Season_Win_Loss]
    FROM (${top_ten_pitchers})
    UNION ALL
    SELECT 'Rankings', [Team_ID, "Year"::VARCHAR],
           ['Team ID', 'Year', 'Rank', 'At Bats'], [length(Team_ID), "Year", "Rank", At_Bats]
    FROM (${first_last_place})
),
cells AS (
    SELECT report, key_values, headings[position] AS heading, position, count(*) AS row_count,
           bool_or(cells[position] IS NULL) AS has_null
    FROM (SELECT *, generate_subscripts(cells, 1) AS position FROM report_rows)
    GROUP BY ALL
)
SELECT report,
       array_to_string([coalesce(value, '(null)') FOR value IN key_values], '|') AS row_key,
       row_count,
       coalesce(string_agg(heading, ', ' ORDER BY position) FILTER (has_null), '') AS null_columns
FROM cells
GROUP BY report, key_values, row_count
HAVING row_count > 1 OR bool_or(has_null)
