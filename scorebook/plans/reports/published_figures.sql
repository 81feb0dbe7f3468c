WITH wide AS (
    SELECT 'AverageSalaries' AS report, "Year"::VARCHAR AS row_key,
           ['Fielding', 'Pitching'] AS measures, [Fielding, Pitching] AS amounts
    FROM (${average_salaries})
    UNION ALL
    SELECT 'HallOfFameAllStarPitchers', Player,
           ['ERA', '# All Star Appearances', 'Hall of Fame Induction Year'],
           [ERA, All_Star_Appearances, Hall_of_Fame_Induction_Year]
    FROM (${hall_of_fame_pitchers})
    UNION ALL
    SELECT 'Pitching', "Year" || '|' || Player,
           ['Regular Season ERA', 'Regular Season Win/Loss',
            'Post-season ERA', 'Post-season Win/Loss'],
           [Regular_Season_ERA, Regular_Season_Win_Loss, Post_Season_ERA, Post_Season_Win_Loss]
    FROM (${top_ten_pitchers})
    UNION ALL
    SELECT 'Rankings', Team_ID || '|' || "Year", ['Rank', 'At Bats'], ["Rank", At_Bats]
    FROM (${first_last_place})
)
SELECT report, row_key, unnest(measures) AS measure, unnest(amounts) AS amount
FROM wide
WHERE report IN (SELECT report FROM (${report_statuses}) WHERE status = 'published')
