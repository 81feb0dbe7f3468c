SELECT file_id, line_no, playerid, yearid, teamid, salary, contractno
FROM (${delivered_lines})
WHERE accepted
