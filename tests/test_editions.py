"""Tests for publishing a report edition: what is overwritten, what is preserved, and the metric diff."""

from scorebook.cli import build_parser, execute
from scorebook.plans.loads.salary_files import salary_files_upsert
from scorebook.plans.reports.editions import figure_movements, publish_edition
from scorebook.sources.tables import read_parquet
from scorebook.sql_definitions import load_sql_definition
from tests.season import EXPECTED_REPORT_LINES, TABLES, with_extra_rows
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    recorded_plans,
    count_file_scans,
)
from tests.tables import HEADER, changes, rows, salary_files, write_tables


def write_existing_reports(reports_dir):
    reports_dir.mkdir(parents=True)
    for name, lines in {**EXPECTED_REPORT_LINES, "Notes": ["not a report"]}.items():
        (reports_dir / name).write_text("\n".join(lines) + "\n")


def test_updates_change_metrics_once_and_rejected_records_are_quarantined(
    spark, tmp_path
):
    # Synthetic input with one malformed line, one file with null content and one unknown operation.
    files = salary_files(f"{HEADER}\npitcher,2001,AAA,30,1\npitcher,2001", None)
    feed = changes(
        "change_id op playerid yearid teamid era w l",
        (1, "U", "q11", 2000, "T", 1.0, 1, 1),
        (2, "?", "q12", 2000, "T", 1.0, 1, 1),
    )
    source = write_tables(
        tmp_path / "source", **TABLES, salary_files=files, pitching_feed=feed
    )
    reports_dir = tmp_path / "public" / "reports"
    state_dir = tmp_path / "state"
    write_existing_reports(reports_dir)

    first_diff_df = publish_edition(
        spark, source, str(state_dir), str(reports_dir)
    ).movements
    second_diff_df = publish_edition(
        spark, source, str(state_dir), str(reports_dir)
    ).movements

    subset_df = first_diff_df.filter(
        "row_key IN ('2001', '2000|q10', '2000|q11', '2001|winner') "
        "AND measure IN ('Pitching', 'Regular Season ERA')"
    )
    assert_rows_equal(
        subset_df.drop("report", "measure"),
        [
            ("2001", 10.0, 20.0, "restated", True),
            ("2000|q10", 5.5, None, "removed", True),
            ("2000|q11", None, 5.1, "added", True),
            ("2001|winner", 3.0, 3.0, "same", True),
        ],
    )
    remaining_df = first_diff_df.filter("movement != 'removed'")
    unchanged_rows = remaining_df.selectExpr(
        "row_key", "measure", "new_amount", "'same'"
    ).collect()
    assert_rows_equal(
        second_diff_df.select("row_key", "measure", "new_amount", "movement"),
        unchanged_rows,
    )
    rejected_df = read_parquet(spark, f"{state_dir}/salary_merge/refused")
    assert_rows_equal(rejected_df.select("reason"), [("field_count",), ("no_text",)])
    quarantine_df = read_parquet(spark, f"{state_dir}/pitching_merge/quarantine")
    assert_rows_equal(quarantine_df.select("reason"), [("bad_op",)])
    assert {path.name for path in reports_dir.parent.rglob("*")} == {
        "reports",
        "Notes",
        *EXPECTED_REPORT_LINES,
    }


def test_validation_failure_leaves_failed_and_later_reports_unchanged(
    spark, tmp_path, capsys
):
    null_era_feed = changes("change_id op playerid yearid", (1, "U", "batter", 1975))
    source = write_tables(tmp_path / "source", **TABLES, pitching_feed=null_era_feed)
    write_existing_reports(tmp_path / "reports")
    old_mtimes = {
        name: (tmp_path / "reports" / name).stat().st_mtime_ns
        for name in EXPECTED_REPORT_LINES
    }

    command = ["edition", "--source", source, "--output-dir", str(tmp_path)]
    assert execute(spark, build_parser().parse_args(command)) == 1

    stdout = capsys.readouterr().out
    assert "null_values" in stdout and stdout.count("skipped") == 2
    new_mtimes = {
        name: (tmp_path / "reports" / name).stat().st_mtime_ns
        for name in EXPECTED_REPORT_LINES
    }
    assert [
        name for name in EXPECTED_REPORT_LINES if new_mtimes[name] != old_mtimes[name]
    ] == ["AverageSalaries"]
    diff_df = read_parquet(spark, f"{tmp_path}/movements")
    assert_rows_equal(
        diff_df.select("report", "movement", "republished").distinct(),
        [(name, "same", name == "AverageSalaries") for name in EXPECTED_REPORT_LINES],
    )


def test_first_edition_recomputes_only_updated_seasons(spark, tmp_path):
    # Synthetic updates, delivered twice; the deletions leave 2001 without a top ten.
    files = salary_files(*[f"{HEADER}\npitcher,2001,AAA,30,1"] * 2)
    deletions = [(1, "D", "undecided", 2001, "T"), (2, "D", "winner", 2001, "T")] * 2
    feed = changes(
        "change_id op playerid yearid teamid", *deletions, (3, "D", "q10", None, "T")
    )
    tables = with_extra_rows(
        teams=rows("teamid yearid team_rank ab", ("undated", None, 1, 5))
    )
    tables["pitching"] = [row | {"stint": 1} for row in TABLES["pitching"]]
    source = write_tables(
        tmp_path / "source", **tables, salary_files=files, pitching_feed=feed
    )

    with recorded_plans() as plans:
        edition = publish_edition(spark, source, str(tmp_path / "state"))

    assert_matches_sql(
        edition.movements, source, load_sql_definition("figure_movements")
    )
    change_types_df = edition.movements.select("movement").distinct()
    assert_rows_equal(change_types_df, [("same",), ("restated",), ("removed",)])
    assert [outcome.status for outcome in edition.outcomes] == ["published"] * 3 + [
        "null_values"
    ]
    assert count_file_scans(plans, "teams.parquet") == 3
    for table in ("appearances.parquet", "pitching_post.parquet"):
        full_plan, incremental_plan = (plan for plan in plans if table in plan)
        assert (
            "EqualTo(yearid,2001)" not in full_plan
            and count_file_scans([incremental_plan], "EqualTo(yearid,2001)") >= 2
        )


def test_first_edition_uses_merged_table_from_earlier_run(spark, season_dir, tmp_path):
    updated_tables = with_extra_rows(
        salaries=rows("playerid yearid salary", ("pitcher", 2001, 30.0))
    )
    earlier_source = write_tables(tmp_path / "earlier", **updated_tables)
    salary_files_upsert(spark, earlier_source, f"{tmp_path}/salary_merge")

    diff_df = publish_edition(spark, season_dir, str(tmp_path)).movements

    changed_df = diff_df.filter("movement != 'same'").select(
        "row_key", "old_amount", "new_amount"
    )
    assert_rows_equal(changed_df, [("2001", 10.0, 20.0)])


def test_diff_metrics_ignores_floating_point_error(spark):
    def make_metrics(*amounts):
        data = [
            ("Report", str(key), "ERA", amount) for key, amount in enumerate(amounts)
        ]
        return spark.createDataFrame(data, ["report", "row_key", "measure", "amount"])

    diff_df = figure_movements(
        make_metrics(0.3, -1e9, 0.0, 0.0), make_metrics(0.1 + 0.2, -1e9 - 2, 0.0, 1e-20)
    )
    expected = [("0", "same"), ("1", "restated"), ("2", "same"), ("3", "restated")]
    assert_rows_equal(diff_df.select("row_key", "movement"), expected)
