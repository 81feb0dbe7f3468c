"""Tests for the behaviour, output and exit code of each CLI command."""

import pytest

from scorebook.catalog import JOBS, STREAMS
from scorebook.cli import build_parser, execute, main
from tests.season import EXPECTED_REPORT_LINES, TABLES
from tests.support import assert_rows_equal
from tests.tables import HEADER, salary_files, write_rows, write_tables


@pytest.fixture
def command(spark):
    return lambda line: execute(spark, build_parser().parse_args(line.split()))


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    entries = [
        line.split() for line in capsys.readouterr().out.splitlines() if line[0] == " "
    ]
    assert [name for name, *_ in entries] == [*JOBS, *STREAMS]
    assert all(len(words) > 4 for words in entries)


def test_only_option_runs_single_report(command, season_dir, tmp_path, capsys):
    assert (
        command(
            f"reports --source {season_dir} --output-dir {tmp_path} --only Pitching"
        )
        == 0
    )
    assert capsys.readouterr().out.split() == [
        "Pitching",
        "published",
        f"{tmp_path}/Pitching",
    ]
    assert [path.name for path in tmp_path.iterdir()] == ["Pitching"]


def test_writes_reports_to_bucket(command, season_dir, tmp_path):
    assert (
        command(f"reports --source {season_dir} --bucket {tmp_path} --only Rankings")
        == 0
    )
    assert (tmp_path / "Rankings").is_dir()


def test_aborted_run_exits_with_error(command, empty_dir, tmp_path, capsys):
    assert command(f"reports --source {empty_dir} --output-dir {tmp_path}") == 1
    assert capsys.readouterr().out.count("skipped") == 3


def test_save_does_not_overwrite_and_check_validates_result(
    spark, command, season_dir, tmp_path, capsys
):
    save_command = f"job last_place_ranks --source {season_dir} --save {tmp_path}/ranks"
    assert [command(save_command), command(save_command)] == [0, 1]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/ranks"), [(2000, 3)])
    assert command(f"check {tmp_path}/ranks SeasonEra") == 1
    assert "SeasonEra failed the columns check" in capsys.readouterr().out


def test_report_reads_merged_table_via_use_option(command, tmp_path):
    files = salary_files(f"{HEADER}\npitcher,2001,AAA,30,1")
    source_arg = (
        f"--source {write_tables(tmp_path / 'source', **TABLES, salary_files=files)}"
    )
    assert (
        command(f"job salary_files_upsert {source_arg} --output-dir {tmp_path}/merged")
        == 0
    )
    use_arg = f"--use salaries={tmp_path}/merged/salaries"
    assert (
        command(
            f"reports {source_arg} {use_arg} --output-dir {tmp_path} --only AverageSalaries"
        )
        == 0
    )
    assert (tmp_path / "AverageSalaries").read_text().endswith("2001,20.0,20.0\n")


def test_stream_processes_inbox_files(command, season_dir, tmp_path):
    write_rows(tmp_path / "salaries" / "all.parquet", "salaries", TABLES["salaries"])
    dir_args = f"--inbox {tmp_path} --output-dir {tmp_path}/output"
    assert command(f"stream average_salaries {dir_args} --source {season_dir}") == 0
    published = (tmp_path / "output" / "AverageSalaries").read_text()
    assert published.splitlines() == EXPECTED_REPORT_LINES["AverageSalaries"]


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("job pitching_feed_merge --source tables", "needs --output-dir"),
        ("job pitcher_careers --source tables --season 2000", "takes no season"),
        (
            "job pitcher_careers --source nowhere",
            "No readable table at nowhere/pitching",
        ),
        ("stream average_salaries --inbox inbox --output-dir output", "needs --source"),
        (
            "job pitcher_careers --source tables --use pitchers=merged",
            "no source table pitchers",
        ),
        (
            "stream yearly_era --inbox nowhere --output-dir output",
            "no inbox at nowhere",
        ),
        ("check nowhere SeasonEra", "No readable table"),
    ],
)
def test_usage_errors_are_logged_without_traceback(command, caplog, line, complaint):
    assert command(line) == 1
    assert complaint in caplog.text
