"""DuckDB SQL equivalents of the jobs in `steps`."""

from scorebook.sql_definitions import load_sql_definition

_RANKING_SQL = load_sql_definition("postseason_pitcher_ranking")

SALARY_EXTRACT = "SELECT playerid, yearid, salary FROM salaries"

CLASSIFIED_APPEARANCES = (
    f"FROM ({load_sql_definition('appearance_roles')}) WHERE COLUMNS(*) IS NOT NULL"
)

SALARY_ROLE_PAIRS = f"""
WITH paid AS (
    SELECT playerid, yearid, count(*) AS salary_rows, sum(salary) AS salary_total,
           count(salary) AS salary_count
    FROM salaries GROUP BY ALL
),
played AS (
    SELECT playerid, yearid, count(*) FILTER (role = 'Fielding') AS fielding_rows,
           count(*) FILTER (role = 'Pitching') AS pitching_rows
    FROM ({CLASSIFIED_APPEARANCES}) GROUP BY ALL
)
FROM paid JOIN played USING (playerid, yearid)
"""

SALARY_BY_SEASON_AND_ROLE = f"""
SELECT yearid, role, count(salary) AS pairs, avg(salary) AS salary
FROM salaries JOIN ({CLASSIFIED_APPEARANCES}) USING (playerid, yearid)
GROUP BY yearid, role
"""

INDUCTION_EXTRACT = "SELECT playerid, yearid FROM hall_of_fame WHERE inducted = 'Y'"

ALLSTAR_PITCHER_TOTALS = """
WITH played AS (FROM allstar_full WHERE gp = 1)
FROM (SELECT playerid, count(yearid) AS games FROM played GROUP BY playerid)
JOIN (
    SELECT playerid, avg(era) AS era FROM played JOIN pitching USING (playerid, yearid) GROUP BY 1
) USING (playerid)
"""

POSTSEASON_EXTRACT = """
SELECT yearid, playerid, teamid, era, w, l FROM pitching_post WHERE era + w + l IS NOT NULL
"""

POSTSEASON_TEAM_TOTALS = f"""
WITH regular AS (
    SELECT playerid, yearid, teamid, count(*) AS stints, sum(era) AS regular_era_total,
           sum(w)::BIGINT AS regular_wins, sum(l)::BIGINT AS regular_losses
    FROM pitching WHERE era + w + l IS NOT NULL GROUP BY ALL
)
SELECT playerid, yearid, teamid, stints AS regular_rows, regular_era_total,
       regular_wins, regular_losses, count(*) AS post_rows, sum(era) AS post_era_total,
       sum(w)::BIGINT AS post_wins, sum(l)::BIGINT AS post_losses
FROM ({POSTSEASON_EXTRACT}) JOIN regular USING (playerid, yearid, teamid)
GROUP BY ALL
"""

CONTENDER_METRICS = f"SELECT * EXCLUDE (place) FROM ({_RANKING_SQL})"

SELECTED_PITCHERS = f"""
SELECT * EXCLUDE (place), place::INT AS place FROM ({_RANKING_SQL}) WHERE place <= 10
"""

STANDINGS_EXTRACT = """
SELECT teamid, yearid, team_rank, ab FROM teams WHERE team_rank IS NOT NULL AND ab IS NOT NULL
"""

LAST_PLACE_RANKS = f"""
SELECT yearid, max(team_rank) AS team_rank FROM ({STANDINGS_EXTRACT}) GROUP BY yearid
"""

LAST_PLACE_TEAMS = f"""
FROM ({STANDINGS_EXTRACT}) SEMI JOIN ({LAST_PLACE_RANKS}) USING (yearid, team_rank)
"""
