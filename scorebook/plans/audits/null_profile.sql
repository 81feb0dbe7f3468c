WITH counts AS (
    UNPIVOT (SELECT 'salaries' AS t, count(*) AS n, count(COLUMNS(*)) FROM salaries)
        ON COLUMNS(* EXCLUDE (t, n))
    UNION ALL
    UNPIVOT (SELECT 'appearances' AS t, count(*) AS n, count(COLUMNS(*)) FROM appearances)
        ON COLUMNS(* EXCLUDE (t, n))
    UNION ALL
    UNPIVOT (SELECT 'hall_of_fame' AS t, count(*) AS n, count(COLUMNS(*)) FROM hall_of_fame)
        ON COLUMNS(* EXCLUDE (t, n))
    UNION ALL
    UNPIVOT (SELECT 'allstar_full' AS t, count(*) AS n, count(COLUMNS(*)) FROM allstar_full)
        ON COLUMNS(* EXCLUDE (t, n))
    UNION ALL
    UNPIVOT (SELECT 'pitching' AS t, count(*) AS n, count(COLUMNS(*)) FROM pitching)
        ON COLUMNS(* EXCLUDE (t, n))
    UNION ALL
    UNPIVOT (SELECT 'pitching_post' AS t, count(*) AS n, count(COLUMNS(*)) FROM pitching_post)
        ON COLUMNS(* EXCLUDE (t, n))
    UNION ALL
    UNPIVOT (SELECT 'teams' AS t, count(*) AS n, count(COLUMNS(*)) FROM teams)
        ON COLUMNS(* EXCLUDE (t, n))
)
SELECT t AS table_name, name AS column_name, n AS row_count, n - value AS null_count,
       (n - value) / nullif(n, 0) AS null_share
FROM counts
