WITH new_salaries AS MATERIALIZED (${upserted_salaries}),
new_pitching AS MATERIALIZED (${merged_pitching}),
old_edition AS MATERIALIZED (${published_figures}),
passed AS MATERIALIZED (
    WITH salaries AS (FROM new_salaries), pitching AS (FROM new_pitching)
    SELECT report FROM (${report_statuses}) WHERE status = 'published'
),
new_figures AS (
    WITH salaries AS (FROM new_salaries), pitching AS (FROM new_pitching)
    FROM (${published_figures})
),
new_edition AS (
    FROM new_figures
    UNION ALL
    FROM old_edition WHERE report NOT IN (FROM passed)
)
SELECT report, row_key, measure, old_edition.amount AS old_amount, new_edition.amount AS new_amount,
       CASE WHEN old_amount IS NULL THEN 'added'
            WHEN new_amount IS NULL THEN 'removed'
            WHEN abs(new_amount - old_amount) > 1e-9 * greatest(abs(old_amount), abs(new_amount))
                THEN 'restated'
            ELSE 'same'
       END AS movement,
       report IN (FROM passed) AS republished
FROM old_edition FULL JOIN new_edition USING (report, row_key, measure)
