"""Tests for the four reports against hand-computed output, and for their publishing rules."""

from pathlib import Path

import pytest

from scorebook.errors import EmptyExtractError, ExtractError, MissingPathError
from scorebook.plans.audits.report_checks import source_extract_guard
from scorebook.plans.reports.average_salaries import average_salaries_report
from scorebook.plans.reports.first_last_place import FIRST_LAST_PLACE
from scorebook.plans.reports.hall_of_fame_pitchers import hall_of_fame_pitchers_report
from scorebook.plans.reports.run import (
    REPORTS,
    reports_to_bucket,
    rerun_reports,
    run_reports,
)
from scorebook.plans.reports.top_ten_pitchers import TOP_TEN_PITCHERS
from scorebook.sinks.csv_files import get_staging_prefix
from scorebook.sinks.destinations import Bucket
from scorebook.sources.tables import STATISTICS_TABLES, read_tables
from tests.season import EXPECTED_REPORT_LINES, TABLES, with_extra_rows
from tests.support import assert_rows_equal
from tests.tables import rows, write_tables

# An inductee whose only all-star season has no ERA, which produces a null in the second report.
INDUCTEE_WITHOUT_ERA = with_extra_rows(
    pitching=rows("playerid yearid", ("batter", 1975))
)


def read_lines(path: Path) -> list[str]:
    return path.read_text().splitlines()


def get_statuses(results) -> list[str]:
    return [result.status for result in results]


def test_run_publishes_only_the_four_report_files(spark, season_dir, tmp_path):
    results = run_reports(spark, season_dir, f"{tmp_path}/output")

    assert get_statuses(results) == ["published"] * 4
    assert [path.name for path in tmp_path.iterdir()] == ["output"]
    assert {
        path.name for path in (tmp_path / "output").iterdir()
    } == EXPECTED_REPORT_LINES.keys()
    for report in REPORTS:
        header, *records = read_lines(tmp_path / "output" / report.name)
        assert [
            header,
            *(records if report.order else sorted(records)),
        ] == EXPECTED_REPORT_LINES[report.name]


def test_failed_check_preserves_existing_file_and_returns_rows(spark, tmp_path, caplog):
    tables_with_pitcher_only_season = with_extra_rows(
        salaries=rows("playerid yearid salary", ("pitcher", 2002, 5.0)),
        appearances=[TABLES["appearances"][0] | {"yearid": 2002}],
    )
    source = write_tables(tmp_path / "source", **tables_with_pitcher_only_season)
    (tmp_path / "AverageSalaries").write_text("old\n")

    result_df = average_salaries_report(spark, source, str(tmp_path))

    assert_rows_equal(
        result_df, [(2000, 60.0, 190.0), (2001, 20.0, 10.0), (2002, None, 5.0)]
    )
    assert read_lines(tmp_path / "AverageSalaries") == ["old"]
    assert (
        "AverageSalaries failed the nulls check: 1 violation(s) in Fielding"
        in caplog.text
    )


def test_team_ranked_both_first_and_last_fails_duplicate_key_check(spark, tmp_path):
    source = write_tables(
        tmp_path, teams=rows("yearid teamid team_rank ab", (2001, "X", 1, 500))
    )
    result = FIRST_LAST_PLACE.run(spark, source)
    assert (result.status, result.path) == ("duplicate_keys", None)
    assert_rows_equal(result.rows, [("X", 2001, 1, 500)] * 2)


def test_top_ten_breaks_ties_by_win_rate_asc_nulls_first_then_player_id(
    spark, tmp_path
):
    leaders = [(f"a{i}", 1.0, 1, 1) for i in range(7)]
    # The mean of 1.1 and 1.3 exceeds 1.2 due to floating-point error, which must not break the tie.
    tied = [("z", 1.1, 0, 0), ("z", 1.3, 0, 0), ("y", 1.2, 0, 1)]
    tied += [("w", 1.2, 1, 1), ("x", 1.2, 1, 1)]
    stints = rows(
        "yearid teamid playerid era w l", *((2000, "T", *row) for row in leaders + tied)
    )
    source = write_tables(tmp_path, pitching=stints, pitching_post=stints)
    top_players = {
        row.Player for row in TOP_TEN_PITCHERS.compute(spark, source).collect()
    }
    assert top_players == {player for player, *_ in leaders} | {"z", "y", "w"}


def test_run_stops_at_first_failure(spark, tmp_path):
    source = write_tables(tmp_path / "source", **INDUCTEE_WITHOUT_ERA)
    results = run_reports(spark, source, f"{tmp_path}/output")
    assert get_statuses(results) == ["published", "null_values", "skipped", "skipped"]
    assert [path.name for path in (tmp_path / "output").iterdir()] == [
        "AverageSalaries"
    ]


def test_empty_extract_raises_and_stops_run(spark, tmp_path):
    source = write_tables(
        tmp_path, **TABLES | {"allstar_full": rows("playerid gp", ("once", 0))}
    )
    with pytest.raises(EmptyExtractError, match="allstar_games"):
        hall_of_fame_pitchers_report(spark, source)
    results = run_reports(spark, source, f"{tmp_path}/output")
    assert get_statuses(results) == ["published", "empty_source", "skipped", "skipped"]


def test_no_matching_join_keys_writes_header_only_file(spark, tmp_path):
    unmatched_tables = TABLES | {
        "salaries": rows("playerid yearid salary", ("stranger", 2000, 1.0))
    }
    average_salaries_report(
        spark, write_tables(tmp_path / "source", **unmatched_tables), str(tmp_path)
    )
    assert read_lines(tmp_path / "AverageSalaries") == ["Year,Fielding,Pitching"]


def test_missing_table_or_column_raises_error_with_extract_name(
    spark, season_dir, tmp_path
):
    with pytest.raises(ExtractError, match="extract 'salaries'"):
        source_extract_guard(spark, str(tmp_path))
    tables = read_tables(spark, season_dir, STATISTICS_TABLES)
    with pytest.raises(ExtractError, match="extract 'teams_ranked'"):
        source_extract_guard(spark, tables | {"teams": tables["teams"].drop("ab")})


def test_rerun_overwrites_only_passing_reports_and_ignores_stale_staging_files(
    spark, tmp_path
):
    source = write_tables(tmp_path / "source", **INDUCTEE_WITHOUT_ERA)
    output_dir = tmp_path / "output"
    stale_staging_dir = Path(f"{get_staging_prefix(str(output_dir))}stopped")
    output_dir.mkdir()
    stale_staging_dir.mkdir()
    # Simulate a truncated part file left by an interrupted run.
    (stale_staging_dir / "part-00000.csv").write_text("Year,Fielding,Pitching\n1871,1.")
    for name in [*EXPECTED_REPORT_LINES, "Notes"]:
        (output_dir / name).write_text("old\n")

    unchanged_files = [
        (name, False, 0)
        for name in [*EXPECTED_REPORT_LINES, "Notes"]
        if name != "AverageSalaries"
    ]
    for _ in range(2):
        listing_df = rerun_reports(spark, source, str(output_dir))
        assert_rows_equal(listing_df, [("AverageSalaries", True, 2), *unchanged_files])
    assert (
        read_lines(output_dir / "AverageSalaries")
        == EXPECTED_REPORT_LINES["AverageSalaries"]
    )
    assert all(read_lines(output_dir / name) == ["old"] for name, *_ in unchanged_files)


def test_bucket_export_overwrites_directories_and_preserves_edge_case_ids(
    spark, tmp_path
):
    edge_case_teams = rows(
        "yearid teamid team_rank ab", (2000, "", 1, 7), (2000, ' a,"b" ', 1, 8)
    )
    source = write_tables(tmp_path / "source", **with_extra_rows(teams=edge_case_teams))
    stale_file = tmp_path / "bucket" / "Rankings" / "part-stale.csv"
    stale_file.parent.mkdir(parents=True)
    stale_file.write_text("Team ID,Year,Rank,At Bats\nZ,1900,1,1\n")

    measures_df = reports_to_bucket(spark, source, Bucket(str(tmp_path / "bucket")))

    at_bats = dict(
        measures_df.filter("measure = 'At Bats'").select("row_key", "amount").collect()
    )
    base_at_bats = {"A|2000": 100, "C|2000": 300, "D|2000": 110, "F|2000": 310}
    assert at_bats == base_at_bats | {"|2000": 7, ' a,"b" |2000': 8}
    assert {
        path.name for path in (tmp_path / "bucket").iterdir()
    } == EXPECTED_REPORT_LINES.keys()
    (part_file,) = (tmp_path / "bucket" / "Pitching").glob("part-*")
    assert read_lines(part_file) == EXPECTED_REPORT_LINES["Pitching"]


def test_bucket_export_requires_existing_bucket(spark, season_dir, tmp_path):
    with pytest.raises(MissingPathError, match="nowhere/AverageSalaries"):
        reports_to_bucket(spark, season_dir, f"{tmp_path}/nowhere")
