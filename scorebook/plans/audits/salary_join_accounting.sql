WITH partners AS (
    SELECT playerid, yearid, count(role) AS roles FROM (${appearance_roles}) GROUP BY ALL
),
judged AS (
    SELECT yearid, roles,
           CASE WHEN roles IS NULL THEN 'no_partner' WHEN roles = 0 THEN 'no_role'
                WHEN salary IS NULL THEN 'null_salary' ELSE 'used'
           END AS fate
    FROM salaries LEFT JOIN partners USING (playerid, yearid)
    WHERE yearid IS NOT NULL
)
SELECT yearid, count(*) AS salary_rows,
       count(*) FILTER (fate = 'no_partner') AS no_partner,
       count(*) FILTER (fate = 'no_role') AS no_role,
       count(*) FILTER (fate = 'null_salary') AS null_salary,
       count(*) FILTER (fate = 'used') AS used_rows,
       coalesce(sum(roles) FILTER (fate = 'used'), 0)::BIGINT AS pairs,
       coalesce(max(roles) FILTER (fate = 'used'), 0) AS max_pairs
FROM judged
GROUP BY yearid
