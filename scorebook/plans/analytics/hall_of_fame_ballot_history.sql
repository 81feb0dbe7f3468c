SELECT playerid, min(yearid) AS first_ballot, induction_year,
       count(DISTINCT yearid) FILTER (induction_year IS NULL OR yearid <= induction_year)
           AS ballot_years,
       max(votes / nullif(ballots, 0)) FILTER (ballots > 0) AS best_share,
       last_season, try_cast(induction_year::BIGINT - last_season AS INT) AS years_waited
FROM hall_of_fame
LEFT JOIN (${induction_years}) USING (playerid)
LEFT JOIN (SELECT playerid, max(yearid) AS last_season FROM appearances GROUP BY 1) USING (playerid)
WHERE playerid IS NOT NULL AND yearid IS NOT NULL
GROUP BY playerid, induction_year, last_season
