"""Tests for streaming jobs: out-of-order data, checkpoint recovery and idempotent batch retries."""

import os
import uuid
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from scorebook.errors import ConfigurationError
from scorebook.filesystem import FileSystem
from scorebook.sources.tables import read_parquet
from scorebook.streaming.deliveries import FeedDailyChecks, SalaryFilesIngest
from scorebook.streaming.era import CorrectedYearlyEra, YearlyEra, stream_yearly_era
from scorebook.streaming.job import StreamingJob
from scorebook.streaming.reports import AverageSalaries, FirstLastPlace, TopTenPitchers
from tests.support import assert_rows_equal
from tests.tables import BASE_TIMESTAMP, HEADER, changes, rows, salary_files, write_rows


@pytest.fixture
def folders(tmp_path) -> tuple[str, str]:
    (tmp_path / "inbox").mkdir()
    return str(tmp_path / "inbox"), str(tmp_path / "output")


def write_to_inbox(job: StreamingJob, table: str, records: list[dict]) -> Path:
    path = Path(job.inbox, table, f"{uuid.uuid4().hex}.parquet")
    staging_path = path.with_name(f".{path.name}")
    write_rows(staging_path, table, records)
    return staging_path.rename(path)


def deliver_and_run(job: StreamingJob, **tables: list[dict]):
    """Write one inbox file per table, run the job from its checkpoint, and return its result."""
    for table, records in tables.items():
        write_to_inbox(job, table, records)
    job.run()
    return job.result()


def delete_last_checkpoint_commit(job: StreamingJob) -> None:
    """Simulate a crash between writing the last batch's output and committing its checkpoint."""
    for commits_dir in Path(job.output_dir).glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_yearly_era_counts_rows_exactly_once_after_crash(spark, folders):
    job = YearlyEra(spark, *folders)
    deliver_and_run(
        job, pitching=rows("yearid era", (2000, 1.0), (None, 5.0), (2001, None))
    )
    deliver_and_run(job, pitching=rows("yearid era", (2000, 4.0), (2000, 4.0)))
    delete_last_checkpoint_commit(job)
    deliver_and_run(job, pitching=rows("yearid era", (2000, 7.0)))
    output_csv = Path(job.output_dir, "YearlyEra").read_text()
    assert output_csv == "yearid,avg_era\n,5.0\n2000,4.0\n2001,\n"


def test_running_job_ingests_file_with_old_modification_time(spark, folders):
    job = YearlyEra(spark, *folders)
    (query,) = job.start("1 second")
    try:
        write_to_inbox(job, "pitching", rows("yearid era", (2000, 1.0)))
        query.processAllAvailable()
        old_file = Path(folders[0], "old.parquet")
        write_rows(old_file, "pitching", rows("yearid era", (2000, 3.0)))
        os.utime(old_file, (BASE_TIMESTAMP.timestamp(), BASE_TIMESTAMP.timestamp()))
        old_file.rename(Path(job.inbox, "pitching", old_file.name))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.result(), [(2000, 2.0)])


def test_stale_changes_do_not_revert_updates_or_deletes(spark, folders):
    job = CorrectedYearlyEra(spark, *folders)
    columns = "change_id changed_at op playerid era"
    next_day = BASE_TIMESTAMP + timedelta(1)
    newer = changes(
        columns, (1, next_day, "U", "ann", 2.0), (2, next_day, "D", "bob", None)
    )
    older = changes(
        columns,
        (3, BASE_TIMESTAMP, "U", "ann", 9.0),
        (4, BASE_TIMESTAMP, "U", "bob", 9.0),
    )
    assert_rows_equal(deliver_and_run(job, pitching_feed=newer), [(2016, 1, 2.0)])
    assert_rows_equal(
        deliver_and_run(job, pitching_feed=older + newer), [(2016, 1, 2.0)]
    )
    assert_rows_equal(
        deliver_and_run(
            job, pitching_feed=changes(columns, (5, next_day, "D", "ann", None))
        ),
        [],
    )


def test_average_salaries_batch_retry_is_idempotent(spark, folders, season_dir):
    job = AverageSalaries(spark, *folders, season_dir)
    columns = "playerid yearid salary"
    initial_df = deliver_and_run(job, salaries=rows(columns, ("pitcher", 2000, 100.0)))
    assert_rows_equal(initial_df, [(2000, None, 100.0)])
    deliver_and_run(
        job, salaries=rows(columns, ("traded", 2000, 400.0), ("fielder", 2000, 50.0))
    )
    delete_last_checkpoint_commit(job)
    assert_rows_equal(
        deliver_and_run(AverageSalaries(spark, *folders, season_dir)),
        [(2000, 50.0, 300.0)],
    )


def test_displaced_pitcher_can_reenter_top_ten(spark, folders):
    def make_stints(**eras: float) -> list[dict]:
        records = ((2000, "T", 1, 1, player, era) for player, era in eras.items())
        return rows("yearid teamid w l playerid era", *records)

    def get_tenth_place(top_ten_df) -> list[str]:
        return [row.playerid for row in top_ten_df.filter("place = 10").collect()]

    job = TopTenPitchers(spark, *folders)
    regular_eras = {f"p{i}": float(i) for i in range(11)}
    postseason_eras = {
        player: era for player, era in regular_eras.items() if player != "p0"
    }
    assert_rows_equal(deliver_and_run(job, pitching=make_stints(**regular_eras)), [])
    assert get_tenth_place(
        deliver_and_run(job, pitching_post=make_stints(**postseason_eras))
    ) == ["p10"]
    assert get_tenth_place(deliver_and_run(job, pitching_post=make_stints(p0=0.0))) == [
        "p9"
    ]
    assert get_tenth_place(deliver_and_run(job, pitching=make_stints(p0=99.0))) == [
        "p10"
    ]


def test_last_place_is_retracted_when_lower_ranked_team_arrives(spark, folders):
    job = FirstLastPlace(spark, *folders)
    columns = "teamid yearid team_rank ab"
    winner = ("A", 2000, 1, 10)
    second = ("B", 2000, 2, 20)
    third = ("C", 2000, 3, 30)
    assert_rows_equal(
        deliver_and_run(job, teams=rows(columns, winner)), [winner, winner]
    )
    deliver_and_run(job, teams=rows(columns, third, third, winner))
    delete_last_checkpoint_commit(job)
    assert_rows_equal(
        deliver_and_run(job, teams=rows(columns, second)),
        [winner, winner, third, third],
    )


def test_feed_checks_deduplicate_changes_regardless_of_lateness(spark, folders):
    job = FeedDailyChecks(spark, *folders)
    columns = "change_id logged_at op"
    next_day = BASE_TIMESTAMP + timedelta(hours=24)
    invalid_changes = changes(columns, (1, next_day + timedelta(microseconds=1), None))
    deliver_and_run(
        job, pitching_feed=invalid_changes * 2 + changes(columns, (2, next_day, "U"))
    )
    next_year_changes = changes(
        "change_id changed_at op stint", (3, BASE_TIMESTAMP + timedelta(365), "D", None)
    )
    deliver_and_run(job, pitching_feed=next_year_changes)
    delete_last_checkpoint_commit(job)
    assert_rows_equal(
        deliver_and_run(job, pitching_feed=invalid_changes),
        [(date(2017, 4, 1), 4, 2, 0, 1, 1, 1), (date(2018, 4, 1), 1, 1, 1, 0, 0, 0)],
    )


def test_ingest_batch_retry_is_idempotent_for_both_outputs(spark, folders):
    job = SalaryFilesIngest(spark, *folders)
    # Synthetic input files: one with a truncated line, one with an invalid header.
    first, second = salary_files(
        f"{HEADER}\nann,2017,AAA,5,1\nbob,20", "who,pay\nann,1\nbob,2"
    )
    deliver_and_run(job, salary_files=[first])
    delete_last_checkpoint_commit(job)
    assert_rows_equal(
        deliver_and_run(job, salary_files=[second]), [(1, 1, 1, 5.0), (2, 0, 2, None)]
    )
    quarantine_df = job.appended("quarantine", "text string, reason string")
    bad_header_rows = [("ann,1", "bad_header"), ("bob,2", "bad_header")]
    assert_rows_equal(quarantine_df, [("bob,20", "field_count"), *bad_header_rows])


def fail(*_arguments):
    raise OSError("storage is down")


def test_failed_batch_leaves_stored_rankings_intact(spark, folders, monkeypatch):
    job = FirstLastPlace(spark, *folders)
    columns = "teamid yearid team_rank ab"
    first_batch = [("A", 2000, 1, 10), ("B", 2000, 2, 20)]
    second_batch = [("C", 2000, 1, 5), ("D", 2000, 3, 7)]
    deliver_and_run(job, teams=rows(columns, *first_batch))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(FileSystem, "move", fail)
        deliver_and_run(job, teams=rows(columns, *second_batch))
    rankings_df = read_parquet(spark, f"{job.output_dir}/Rankings")
    assert rankings_df.columns == ["Team_ID", "Year", "Rank", "At_Bats"]
    assert_rows_equal(rankings_df, first_batch)
    assert_rows_equal(deliver_and_run(job), [first_batch[0], *second_batch])


def test_batch_reads_only_affected_season_partitions(spark, folders):
    def deliver_seasons(*years: int):
        stints = rows(
            "yearid teamid w l playerid era", *((y, "T", 1, 1, "a", 2.0) for y in years)
        )
        return deliver_and_run(job, pitching=stints, pitching_post=stints)

    job = TopTenPitchers(spark, *folders)
    deliver_seasons(2000, 2001)
    (other_season_file,) = Path(job.output_dir).glob("totals/*/part=2000/*.parquet")
    # Deliberately corrupt the file so that any read of it fails.
    other_season_file.write_text("no Parquet")
    assert_rows_equal(
        deliver_seasons(2001), [(year, 1, "a", 2.0, 0.5) for year in (2000, 2001)]
    )


def test_query_failure_stops_other_queries(spark, folders):
    class PartiallyFailingJob(FirstLastPlace):
        def writers(self, teams):
            failing_writer = teams.writeStream.foreachBatch(fail)
            return {"sound": self.appender(teams, "all"), "broken": failing_writer}

    job = PartiallyFailingJob(spark, *folders)
    write_to_inbox(job, "teams", rows("team_rank ab", (1, 1)))
    with pytest.raises(StreamingQueryException, match="storage is down"):
        job.run("1 second")
    assert not spark.streams.active


def test_stream_resumes_after_replay_and_rejects_second_replay(
    spark, season_dir, tmp_path
):
    stream_yearly_era(spark, season_dir, str(tmp_path))
    job = YearlyEra(spark, f"{tmp_path}/inbox", str(tmp_path))
    yearly_era_df = deliver_and_run(job, pitching=rows("yearid era", (1972, 1.0)))
    assert_rows_equal(yearly_era_df.filter("yearid = 1972"), [(1972, 5.0)])
    with pytest.raises(ConfigurationError, match="twice"):
        stream_yearly_era(spark, season_dir, str(tmp_path))
