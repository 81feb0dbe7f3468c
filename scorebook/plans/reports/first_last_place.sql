WITH ranked AS (
    SELECT teamid AS Team_ID, yearid AS "Year", team_rank AS "Rank", ab AS At_Bats
    FROM teams
    WHERE team_rank IS NOT NULL AND ab IS NOT NULL
)
SELECT * FROM ranked WHERE "Rank" = 1
UNION ALL
SELECT * FROM ranked team
WHERE "Rank" = (SELECT max(other."Rank") FROM ranked other WHERE other."Year" = team."Year")
