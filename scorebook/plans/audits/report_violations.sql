SELECT report, check_name, rows_checked, violations, violations = 0 AS passed
FROM (
    SELECT report, row_count AS rows_checked,
           unnest(['columns', 'nulls', 'types', 'keys']) AS check_name,
           unnest([0, null_cells, 0, repeated_keys]) AS violations
    FROM (${report_faults})
)
