SELECT playerid, yearid,
       CASE WHEN g_p > g_1b::BIGINT + g_2b + g_3b + g_ss THEN 'Pitching'
            WHEN g_1b::BIGINT + g_2b + g_3b + g_ss > 0 THEN 'Fielding'
       END AS role
FROM appearances
