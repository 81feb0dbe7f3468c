"""Registry of the jobs and streams that the CLI can run by name."""

from scorebook.plans.analytics import (
    honours,
    networks,
    pay,
    pitching,
    population,
    seasons,
    standings,
)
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
from scorebook.plans.models import (
    accuracy,
    era,
    induction,
    positions,
    salary,
    similarity,
)
from scorebook.plans.reports import steps
from scorebook.streaming import deliveries as delivery_streams
from scorebook.streaming import era as era_streams
from scorebook.streaming import reports as report_streams

JOB_GROUPS = {
    "Loads": (
        snapshot.source_snapshot_by_season,
        cleaning.clean_source_tables,
        salary_files.salary_files_load,
        salary_files.salary_files_upsert,
        pitching_feed.pitching_feed_merge,
        history.pitching_version_history,
        refresh.top_ten_refresh_changes,
        refresh.average_salaries_refresh,
        facts.player_season_facts,
        export.export_table,
        export.player_sample_extract,
    ),
    "Audits": (
        report_checks.source_extract_guard,
        report_checks.report_contract_checks,
        report_checks.report_blockers,
        report_checks.salary_join_accounting,
        profiles.source_null_profile,
        profiles.source_duplicate_keys,
        profiles.approx_hot_keys,
        links.unmatched_key_audit,
        links.player_id_variants,
        links.team_record_reconciliation,
        salaries.salary_file_checks,
        salaries.suspect_salaries,
        quarantine.pitching_quarantine,
    ),
    "Analytics": (
        seasons.player_season_roles,
        pay.average_salaries_per_player,
        pay.salary_rollup_by_role,
        pay.salary_against_role_average,
        pay.top_earners_by_role,
        pay.salary_year_over_year,
        pay.salary_median_and_gini,
        pay.approx_salary_percentiles,
        pay.pay_against_era_fit,
        standings.division_first_last_place,
        standings.first_last_place_payroll,
        standings.worst_to_first_teams,
        pitching.postseason_pitcher_ranking,
        pitching.league_era_leaders,
        pitching.pitcher_careers,
        pitching.rolling_three_season_era,
        pitching.league_adjusted_era,
        honours.allstar_against_other_years,
        honours.allstar_streaks,
        honours.hall_of_fame_ballot_history,
        networks.teammate_groups,
        networks.hall_of_fame_distance,
        networks.team_draw_scores,
        population.approx_distinct_players,
    ),
    "Models": (
        salary.salary_model,
        era.next_season_era_model,
        accuracy.forecast_accuracy,
        induction.induction_model,
        positions.position_clusters,
        similarity.similar_pitchers,
    ),
    "Replays": (
        era_streams.stream_yearly_era,
        era_streams.stream_corrected_yearly_era,
        report_streams.stream_average_salaries,
        report_streams.stream_top_ten_pitchers,
        report_streams.stream_first_last_place,
        delivery_streams.stream_feed_daily_checks,
        delivery_streams.stream_salary_files_ingest,
    ),
    "Report steps": (
        steps.salary_extract,
        steps.classified_appearances,
        steps.salary_role_pairs,
        steps.salary_by_season_and_role,
        steps.average_salaries_draft,
        steps.induction_extract,
        steps.first_inductions,
        steps.allstar_pitcher_totals,
        steps.hall_of_fame_pitchers_draft,
        steps.postseason_extract,
        steps.postseason_team_totals,
        steps.contender_figures,
        steps.chosen_pitchers,
        steps.top_ten_pitchers_draft,
        steps.standings_extract,
        steps.last_place_ranks,
        steps.last_place_teams,
        steps.first_last_place_draft,
    ),
}

JOBS = {job.__name__: job for group in JOB_GROUPS.values() for job in group}

STREAMS = {
    "yearly_era": era_streams.YearlyEra,
    "corrected_yearly_era": era_streams.CorrectedYearlyEra,
    "average_salaries": report_streams.AverageSalaries,
    "top_ten_pitchers": report_streams.TopTenPitchers,
    "first_last_place": report_streams.FirstLastPlace,
    "feed_daily_checks": delivery_streams.FeedDailyChecks,
    "salary_files_ingest": delivery_streams.SalaryFilesIngest,
}
