"""Every job with an exact result equals its plain SQL definition."""

import pytest

from scorebook.plans.analytics import honours, pay, pitching, seasons, standings
from scorebook.plans.audits import links, profiles, quarantine, report_checks, salaries
from scorebook.plans.loads import (
    cleaning,
    export,
    facts,
    history,
    pitching_feed,
    refresh,
    salary_files,
    snapshot,
)
from scorebook.plans.reports import (
    average_salaries,
    editions,
    first_last_place,
    hall_of_fame_pitchers,
    run,
    steps,
    steps_sql,
    top_ten_pitchers,
)
from scorebook.sql_definitions import load_sql_definition
from scorebook.streaming import deliveries, era, reports
from tests.support import assert_matches_sql

SQL_FILES = {
    average_salaries.average_salaries_report: "average_salaries",
    hall_of_fame_pitchers.hall_of_fame_pitchers_report: "hall_of_fame_pitchers",
    top_ten_pitchers.top_ten_pitchers_report: "top_ten_pitchers",
    first_last_place.first_last_place_report: "first_last_place",
    run.all_reports_run: "report_statuses",
    run.reports_to_folder: "published_figures",
    run.reports_to_bucket: "published_figures",
    editions.deliveries_to_reports_run: "figure_movements",
    steps.first_inductions: "induction_years",
    steps.average_salaries_draft: "average_salaries",
    steps.hall_of_fame_pitchers_draft: "hall_of_fame_pitchers",
    steps.top_ten_pitchers_draft: "top_ten_pitchers",
    steps.first_last_place_draft: "first_last_place",
    salary_files.salary_files_load: "accepted_lines",
    salary_files.salary_files_upsert: "upserted_salaries",
    pitching_feed.pitching_feed_merge: "merged_pitching",
    history.pitching_version_history: "pitching_versions",
    cleaning.clean_source_tables: "cleaning_account",
    refresh.top_ten_refresh_changes: "top_ten_movements",
    refresh.average_salaries_refresh: "refreshed_average_salaries",
    snapshot.source_snapshot_by_season: "season_row_counts",
    facts.player_season_facts: "player_season_facts",
    report_checks.source_extract_guard: "extract_sizes",
    report_checks.report_contract_checks: "report_violations",
    report_checks.report_blockers: "report_blockers",
    report_checks.salary_join_accounting: "salary_join_accounting",
    profiles.source_null_profile: "null_profile",
    profiles.source_duplicate_keys: "duplicate_keys",
    links.unmatched_key_audit: "unmatched_keys",
    links.player_id_variants: "player_id_variants",
    links.team_record_reconciliation: "team_record_reconciliation",
    salaries.salary_file_checks: "salary_file_verdicts",
    salaries.suspect_salaries: "suspect_salaries",
    quarantine.pitching_quarantine: "pitching_verdicts",
    seasons.player_season_roles: "player_season_roles",
    pay.average_salaries_per_player: "average_salaries_per_player",
    pay.salary_rollup_by_role: "salary_rollup_by_role",
    pay.salary_against_role_average: "salary_against_role_average",
    pay.top_earners_by_role: "top_earners_by_role",
    pay.salary_year_over_year: "salary_year_over_year",
    pay.salary_median_and_gini: "salary_median_and_gini",
    pay.pay_against_era_fit: "pay_against_era_fit",
    standings.division_first_last_place: "division_first_last_place",
    standings.first_last_place_payroll: "first_last_place_payroll",
    standings.worst_to_first_teams: "worst_to_first_teams",
    pitching.postseason_pitcher_ranking: "postseason_pitcher_ranking",
    pitching.league_era_leaders: "league_era_leaders",
    pitching.pitcher_careers: "pitcher_careers",
    pitching.rolling_three_season_era: "rolling_three_season_era",
    honours.allstar_against_other_years: "allstar_against_other_years",
    honours.allstar_streaks: "allstar_streaks",
    honours.hall_of_fame_ballot_history: "hall_of_fame_ballot_history",
    era.stream_yearly_era: "yearly_era",
    era.stream_corrected_yearly_era: "corrected_yearly_era",
    reports.stream_average_salaries: "average_salaries",
    reports.stream_top_ten_pitchers: "top_ten_places",
    reports.stream_first_last_place: "first_last_place",
    deliveries.stream_feed_daily_checks: "feed_daily_checks",
    deliveries.stream_salary_files_ingest: "ingested_line_counts",
}

REFERENCE_QUERIES = {
    job: load_sql_definition(name) for job, name in SQL_FILES.items()
} | {
    export.export_table: "FROM hall_of_fame",
    steps.salary_extract: steps_sql.SALARY_EXTRACT,
    steps.classified_appearances: steps_sql.CLASSIFIED_APPEARANCES,
    steps.salary_role_pairs: steps_sql.SALARY_ROLE_PAIRS,
    steps.salary_by_season_and_role: steps_sql.SALARY_BY_SEASON_AND_ROLE,
    steps.induction_extract: steps_sql.INDUCTION_EXTRACT,
    steps.allstar_pitcher_totals: steps_sql.ALLSTAR_PITCHER_TOTALS,
    steps.postseason_extract: steps_sql.POSTSEASON_EXTRACT,
    steps.postseason_team_totals: steps_sql.POSTSEASON_TEAM_TOTALS,
    steps.contender_figures: steps_sql.CONTENDER_METRICS,
    steps.chosen_pitchers: steps_sql.SELECTED_PITCHERS,
    steps.standings_extract: steps_sql.STANDINGS_EXTRACT,
    steps.last_place_ranks: steps_sql.LAST_PLACE_RANKS,
    steps.last_place_teams: steps_sql.LAST_PLACE_TEAMS,
}

# For these jobs, an empty extract is an error.
JOBS_REQUIRING_ROWS = {
    average_salaries.average_salaries_report,
    hall_of_fame_pitchers.hall_of_fame_pitchers_report,
    top_ten_pitchers.top_ten_pitchers_report,
    first_last_place.first_last_place_report,
    steps.salary_extract,
    steps.induction_extract,
    steps.postseason_extract,
    steps.standings_extract,
}


@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=lambda job: job.__name__)
def test_job_equals_its_sql(job, on_all_tables):
    def check(result, folder):
        assert_matches_sql(result, folder, REFERENCE_QUERIES[job])

    on_all_tables(job, check, needs_rows=job in JOBS_REQUIRING_ROWS)
