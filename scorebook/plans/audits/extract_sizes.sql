SELECT *, extract_rows = 0 AS is_empty
FROM (
    SELECT 'salaries' AS extract_name, 'AverageSalaries' AS report,
           count(*) AS source_rows, count(*) AS extract_rows
    FROM salaries
    UNION ALL
    SELECT 'appearances', 'AverageSalaries', count(*), count(*) FROM appearances
    UNION ALL
    SELECT 'inductions', 'HallOfFameAllStarPitchers', count(*), count(*) FILTER (inducted = 'Y')
    FROM hall_of_fame
    UNION ALL
    SELECT 'allstar_games', 'HallOfFameAllStarPitchers', count(*), count(*) FILTER (gp = 1)
    FROM allstar_full
    UNION ALL
    SELECT 'pitching', 'HallOfFameAllStarPitchers', count(*), count(*) FROM pitching
    UNION ALL
    SELECT 'pitching_complete', 'Pitching', count(*), count(era + w + l) FROM pitching
    UNION ALL
    SELECT 'post_complete', 'Pitching', count(*), count(era + w + l) FROM pitching_post
    UNION ALL
    SELECT 'teams_ranked', 'Rankings', count(*), count(team_rank::BIGINT + ab) FROM teams
)
