WITH statuses AS (
    SELECT run_order, report, row_count,
           CASE WHEN sum(null_cells + repeated_keys) OVER earlier > 0 THEN 'skipped'
                WHEN has_empty_extract THEN 'empty_source'
                WHEN null_cells > 0 THEN 'null_values'
                WHEN repeated_keys > 0 THEN 'duplicate_keys'
                ELSE 'published'
           END AS own_status,
           if(bool_or(has_empty_extract) OVER earlier, 'skipped', own_status) AS status
    FROM (${report_faults})
    JOIN (SELECT report, bool_or(is_empty) AS has_empty_extract FROM (${extract_sizes}) GROUP BY 1)
        USING (report)
    WINDOW earlier AS (ORDER BY run_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT run_order, report, status,
       if(status = 'published', row_count, NULL) AS data_rows,
       if(status = 'published', [
           'Year,Fielding,Pitching',
           'Player,ERA,# All Star Appearances,Hall of Fame Induction Year',
           'Year,Player,Regular Season ERA,Regular Season Win/Loss,'
               || 'Post-season ERA,Post-season Win/Loss',
           'Team ID,Year,Rank,At Bats'
       ][run_order], NULL) AS header
FROM statuses
