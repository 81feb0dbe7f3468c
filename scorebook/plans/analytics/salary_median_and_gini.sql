WITH numbered AS (
    SELECT yearid, pay, row_number() OVER (PARTITION BY yearid ORDER BY pay) AS i,
           count(*) OVER (PARTITION BY yearid) AS n
    FROM (${paid_seasons})
)
SELECT yearid, n AS players, median(pay) AS median_pay,
       sum(pay) FILTER (i > n - ceil(n / 10)) / sum(pay) AS top_tenth_share,
       sum((2 * i - n - 1) * pay) / (n * sum(pay)) AS gini
FROM numbered
GROUP BY yearid, n
