"""Tests for the persisted output and idempotency of the load jobs."""

from datetime import timedelta

import pytest

from scorebook.errors import CheckFailedError, ExtractError, WriteError
from scorebook.plans.audits.quarantine import pitching_quarantine
from scorebook.plans.loads import facts
from scorebook.plans.loads.export import player_sample_extract
from scorebook.plans.loads.pitching_feed import pitching_feed_merge
from scorebook.plans.loads.refresh import (
    average_salaries_refresh,
    top_ten_refresh_changes,
)
from scorebook.plans.loads.salary_files import salary_files_load, salary_files_upsert
from scorebook.plans.loads.snapshot import source_snapshot_by_season
from scorebook.plans.reports.average_salaries import AVERAGE_SALARIES
from scorebook.sinks.table_group import TableGroup
from scorebook.sources.tables import (
    SCHEMAS,
    STATISTICS_TABLES,
    read_parquet,
    read_tables,
)
from scorebook.sql_definitions import load_sql_definition
from tests.season import TABLES, with_extra_rows
from tests.support import assert_matches_sql, assert_rows_equal, get_parquet_mtimes
from tests.tables import (
    BASE_TIMESTAMP,
    HEADER,
    changes,
    rows,
    salary_files,
    write_tables,
)


def read_stored_table(spark, path):
    return read_parquet(spark, str(path))


def test_rejected_files_and_lines_are_quarantined_with_raw_text_and_reason(
    spark, tmp_path
):
    # Synthetic salary files with one error per rejected line.
    lines = [
        "7,ann,2017,AAA,1.50",
        "",
        "7,ann,2017",
        "7,,2017,AAA,1",
        "7,ann,2017,AAA,1e3",
    ]
    reordered_csv = "\r\n".join(["contractNo,playerID,yearID,teamID,salary", *lines])
    files = salary_files(reordered_csv, "player,pay\nann,1", None)

    accepted_df = salary_files_load(
        spark, write_tables(tmp_path, salary_files=files), str(tmp_path)
    )

    assert_rows_equal(accepted_df, [(1, 2, "ann", 2017, "AAA", 1.5, 7)])
    assert_rows_equal(
        read_stored_table(spark, tmp_path / "quarantine").drop("file_name"),
        [
            (1, 4, lines[2], "field_count"),
            (1, 5, lines[3], "empty_field"),
            (1, 6, lines[4], "bad_value"),
            (2, None, "player,pay\nann,1", "bad_header"),
            (3, None, None, "no_text"),
        ],
    )


def test_salary_upsert_keeps_latest_record_and_is_idempotent(spark, tmp_path):
    duplicate_rows = [
        ("ann", 2016, "AAA", 1.0),
        ("bob", 2016, "AAA", 2.0),
        ("ann", 2016, None, 3.0),
    ] * 2
    source = write_tables(
        tmp_path / "source",
        salaries=rows("playerid yearid teamid salary", *duplicate_rows),
        salary_files=salary_files(
            f"{HEADER}\nann,2016,AAA,90,1\ncy,2017,AAA,5,2",
            f"{HEADER}\nann,2016,AAA,80,3\nann,2016,AAA,70,4",
        ),
    )
    first_run_df = salary_files_upsert(spark, source, str(tmp_path))
    unchanged_rows = [
        ("bob", 2016, "AAA", 2.0, "kept"),
        ("ann", 2016, None, 3.0, "kept"),
    ] * 2
    upserted_rows = [
        ("ann", 2016, "AAA", 70.0, "updated"),
        ("cy", 2017, "AAA", 5.0, "inserted"),
    ]
    assert_rows_equal(first_run_df, unchanged_rows + upserted_rows)
    second_run_df = salary_files_upsert(spark, source, str(tmp_path))
    assert_rows_equal(
        second_run_df.drop("origin"), first_run_df.drop("origin").collect()
    )


def test_feed_merge_applies_changes_in_order_and_is_idempotent(spark, tmp_path):
    stints = [
        (player, 2016, "AAA", 1, 9.0) for player in ("kept", "gone", "gone", "back")
    ]
    source = write_tables(
        tmp_path / "source",
        pitching=rows("playerid yearid teamid stint era", *stints),
        pitching_feed=changes(
            "change_id changed_at op playerid era",
            (1, BASE_TIMESTAMP + timedelta(2), "D", "gone", None),
            (2, BASE_TIMESTAMP + timedelta(1), "U", "gone", 1.0),
            (3, BASE_TIMESTAMP, "D", "back", None),
            (4, BASE_TIMESTAMP, "U", "back", 2.0),
            (5, BASE_TIMESTAMP, "u", "kept", 3.0),
            (6, BASE_TIMESTAMP, "U", None, 4.0),
        ),
    )
    for _ in range(2):
        merged_df = pitching_feed_merge(spark, source, str(tmp_path))
        expected = [("kept", 9.0, None), ("back", 2.0, 4)]
        assert_rows_equal(merged_df.select("playerid", "era", "change_id"), expected)
    quarantine_df = read_stored_table(spark, tmp_path / "quarantine")
    assert_rows_equal(
        quarantine_df.select("change_id", "reason"), [(5, "bad_op"), (6, "null_key")]
    )


def test_late_arriving_changes_do_not_overwrite_newer_changes(spark, tmp_path):
    columns = "change_id changed_at op playerid era"
    later_ts = BASE_TIMESTAMP + timedelta(1)
    original_file, correction_file = salary_files(
        *(f"{HEADER}\nann,2016,AAA,{salary},1" for salary in (10, 20))
    )
    newer_source = write_tables(
        tmp_path / "newer",
        pitching_feed=changes(
            columns, (1, later_ts, "U", "ann", 2.0), (2, later_ts, "D", "bob", None)
        ),
        salary_files=[correction_file],
    )
    older_source = write_tables(
        tmp_path / "older",
        pitching_feed=changes(
            columns,
            (3, BASE_TIMESTAMP, "U", "ann", 9.0),
            (4, BASE_TIMESTAMP, "U", "bob", 9.0),
        ),
        salary_files=[original_file],
    )
    for source in (newer_source, older_source):
        pitching_df = pitching_feed_merge(spark, source, str(tmp_path))
        assert_rows_equal(
            pitching_df.select("playerid", "era", "change_id"), [("ann", 2.0, 1)]
        )
        assert_rows_equal(
            salary_files_upsert(spark, source, str(tmp_path)).select("salary"),
            [(20.0,)],
        )


@pytest.mark.parametrize(
    ("merge", "table"),
    [(pitching_feed_merge, "pitching"), (salary_files_upsert, "salaries")],
)
def test_merge_is_atomic_and_rewrites_only_changed_partitions(
    spark, season_dir, tmp_path, monkeypatch, merge, table
):
    def fail_on_state_write(group, name, *args, original_write=TableGroup._write):
        if name != table:
            raise OSError("storage is down")
        return original_write(group, name, *args)

    feed = changes("change_id op playerid yearid", (1, "U", "new", 2001))
    files = salary_files(f"{HEADER}\nnew,2001,AAA,30,1")
    source = write_tables(tmp_path / "source", pitching_feed=feed, salary_files=files)
    files_before = set(merge(spark, season_dir, str(tmp_path)).inputFiles())
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(TableGroup, "_write", fail_on_state_write)
        merge(spark, source, str(tmp_path))
    assert set(read_stored_table(spark, tmp_path / table).inputFiles()) == files_before

    merged_df = merge(spark, source, str(tmp_path))
    files_after = set(merged_df.inputFiles())
    assert merged_df.filter("playerid = 'new'").count() == 1
    assert files_before & files_after and {
        path.split("/")[-2] for path in files_before ^ files_after
    } == {"part=2001"}
    assert set(merge(spark, source, str(tmp_path)).inputFiles()) == files_after


def test_quarantine_deduplicates_invalid_changes_across_batches(spark, tmp_path):
    for batch_id, change_ids in enumerate([(1, 2), (3, 2, 3)]):
        feed = changes("change_id op", *((change_id, "?") for change_id in change_ids))
        source = write_tables(tmp_path / f"part-{batch_id}", pitching_feed=feed)
        pitching_feed_merge(spark, source, str(tmp_path))
    assert_rows_equal(
        read_stored_table(spark, tmp_path / "quarantine").select("change_id"),
        [(1,), (2,), (3,)],
    )


@pytest.mark.parametrize(
    ("refresh", "report", "table", "column"),
    [
        (top_ten_refresh_changes, "Pitching", "pitching_feed", "changed_at"),
        (average_salaries_refresh, "AverageSalaries", "salary_files", "sent_at"),
    ],
)
def test_incremental_refresh_matches_single_batch_in_either_order(
    spark, sample_dir, tmp_path, refresh, report, table, column
):
    tables = read_tables(spark, sample_dir, list(SCHEMAS))
    early_df, late_df = (
        tables[table].filter(f"{column} {operator} '2017-07-01'")
        for operator in ("<", ">=")
    )
    refresh(spark, tables, f"{tmp_path}/whole")
    for order, batches in {
        "forwards": (early_df, late_df),
        "backwards": (late_df, early_df),
    }.items():
        for batch_df in batches:
            refresh(spark, tables | {table: batch_df}, f"{tmp_path}/{order}")
        expected = read_stored_table(spark, tmp_path / "whole" / report).collect()
        assert_rows_equal(read_stored_table(spark, tmp_path / order / report), expected)


def test_snapshot_backfills_missing_seasons(spark, sample_dir, tmp_path):
    tables = read_tables(spark, sample_dir, STATISTICS_TABLES)
    cutoff_filter = "yearid IS NULL OR yearid < 2014 OR (yearid = 2014 AND hash(*) > 0)"
    stale_tables = {name: df.filter(cutoff_filter) for name, df in tables.items()}
    source_snapshot_by_season(spark, stale_tables, str(tmp_path))
    counts_df = source_snapshot_by_season(spark, sample_dir, str(tmp_path))
    assert_matches_sql(counts_df, sample_dir, load_sql_definition("season_row_counts"))


def test_sample_extract_can_be_rerun_into_same_directory(spark, season_dir, tmp_path):
    for _ in range(2):
        player_sample_extract(spark, season_dir, str(tmp_path), share=1)
    with pytest.raises(WriteError, match="another table"):
        player_sample_extract(spark, season_dir, str(tmp_path), share=0.5)
    expected = AVERAGE_SALARIES.compute(spark, season_dir).collect()
    assert_rows_equal(AVERAGE_SALARIES.compute(spark, str(tmp_path)), expected)


def test_salary_refresh_rewrites_only_affected_partitions(spark, season_dir, tmp_path):
    average_salaries_refresh(spark, season_dir, str(tmp_path))
    mtimes_before = get_parquet_mtimes(tmp_path / "AverageSalaries" / "Year=2000")
    files = salary_files(f"{HEADER}\npitcher,2001,AAA,30,1\npitcher,2017,AAA,99,2")
    source = write_tables(tmp_path / "source", **TABLES, salary_files=files)

    for _ in range(2):
        refreshed_df = average_salaries_refresh(spark, source, str(tmp_path))
        assert_rows_equal(
            refreshed_df, [(2000, 60.0, 190.0, False), (2001, 20.0, 20.0, True)]
        )
    assert (
        get_parquet_mtimes(tmp_path / "AverageSalaries" / "Year=2000") == mtimes_before
    )


def test_top_ten_refresh_can_empty_a_partition(spark, season_dir, tmp_path):
    top_ten_refresh_changes(spark, season_dir, str(tmp_path))
    mtimes_before = get_parquet_mtimes(tmp_path / "Pitching" / "Year=2000")
    feed = changes(
        "change_id op playerid yearid teamid",
        (1, "D", "undecided", 2001, "T"),
        (2, "D", "winner", 2001, "T"),
    )
    first_stints = [row | {"stint": 1} for row in TABLES["pitching"]]
    tables = TABLES | {"pitching": first_stints, "pitching_feed": feed}

    diff_df = top_ten_refresh_changes(
        spark, write_tables(tmp_path / "new", **tables), str(tmp_path)
    )

    assert_rows_equal(
        diff_df.drop("playerid"),
        [(2000, "stayed", 5.5, 5.5)] * 10 + [(2001, "left", 3.0, None)] * 2,
    )
    assert get_parquet_mtimes(tmp_path / "Pitching" / "Year=2000") == mtimes_before


def test_snapshot_reloads_one_season_and_is_readable_as_source(
    spark, season_dir, tmp_path
):
    snapshot_dir = str(tmp_path / "snapshot")
    source_snapshot_by_season(spark, season_dir, snapshot_dir)
    extra_salaries = rows(
        "playerid yearid salary", ("pitcher", 2000, 1e6), ("pitcher", 2001, 30.0)
    )
    source = write_tables(
        tmp_path / "source", **with_extra_rows(salaries=extra_salaries)
    )

    source_snapshot_by_season(spark, source, snapshot_dir, season=2001)

    report_df = AVERAGE_SALARIES.compute(spark, snapshot_dir)
    assert_rows_equal(report_df, [(2000, 60.0, 190.0), (2001, 20.0, 20.0)])


def test_clean_and_quarantined_rows_are_written_to_separate_tables(spark, tmp_path):
    player_eras = [("ann", 1.0)] * 3 + [
        ("bob", 1.0),
        ("bob", 2.0),
        ("ann", None),
        (None, None),
    ]
    stints = rows(
        "yearid teamid stint w l playerid era",
        *((1, "A", 1, 0, 0, *row) for row in player_eras),
    )
    pitching_quarantine(
        spark, write_tables(tmp_path / "source", pitching=stints), str(tmp_path)
    )
    assert_rows_equal(
        read_stored_table(spark, tmp_path / "clean"), [("ann", 1, "A", 1, 1.0, 0, 0)]
    )
    assert_rows_equal(
        read_stored_table(spark, tmp_path / "quarantine").select("playerid", "verdict"),
        [("ann", "repeat"), ("bob", "conflict")] * 2
        + [("ann", "null_figure"), (None, "null_key")],
    )


def test_fact_table_with_duplicate_keys_is_not_committed(
    spark, season_dir, tmp_path, monkeypatch
):
    valid_df = facts.season_facts(spark, season_dir)
    monkeypatch.setattr(facts, "season_facts", lambda *_: valid_df.union(valid_df))
    with pytest.raises(CheckFailedError, match="keys"):
        facts.player_season_facts(spark, season_dir, str(tmp_path))
    with pytest.raises(ExtractError):
        read_stored_table(spark, tmp_path / "player_season_facts")
