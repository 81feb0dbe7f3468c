"""Tests for the pitching table's version history and incremental change feed merges."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from scorebook.cli import build_parser, execute
from scorebook.operators.ranking import with_next_value
from scorebook.plans.loads.history import read_pitching_as_of, pitching_version_history
from scorebook.plans.loads.pitching_feed import merge_feed_parts, split_feed_by_arrival
from scorebook.sources.tables import read_parquet, read_table
from scorebook.sql_definitions import load_sql_definition
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    recorded_plans,
    count_file_scans,
)
from tests.tables import BASE_TIMESTAMP, changes, rows, write_tables

DAYS = [BASE_TIMESTAMP + timedelta(days) for days in range(5)]


def build_merge_sql(condition: str) -> str:
    """Return the SQL for a full merge of the feed rows that match `condition`."""
    merge_sql = f"WITH pitching_feed AS (FROM part) FROM ({load_sql_definition('merged_pitching')})"
    return f"WITH part AS (FROM pitching_feed WHERE {condition}) FROM ({merge_sql})"


def test_version_ends_at_next_applied_change(spark, tmp_path):
    source = write_tables(
        tmp_path / "source",
        pitching=rows(
            "playerid yearid teamid stint era", *[("ann", 2016, "AAA", 1, 9.0)] * 2
        ),
        pitching_feed=changes(
            "change_id changed_at op era",
            (9, DAYS[0], "?", 0.0),
            (7, DAYS[1], "D", None),
            *[(8, DAYS[1], "U", 1.0)] * 2,
            (3, DAYS[2], "U", 2.0),
            (4, DAYS[2], "D", None),
            (1, DAYS[4], "U", 1.0),
        ),
    )
    history_df = pitching_version_history(spark, source, str(tmp_path))
    assert_rows_equal(
        history_df.select("era", "change_id", "valid_from", "valid_to"),
        [
            *[(9.0, None, None, DAYS[1])] * 2,
            (1.0, 8, DAYS[1], DAYS[2]),
            (1.0, 1, DAYS[4], None),
        ],
    )
    command = ["as-of", str(tmp_path), "2017-04-02T12:00", "--save", f"{tmp_path}/then"]
    assert execute(spark, build_parser().parse_args(command)) == 0
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/then").select("change_id"), [(8,)]
    )


def test_as_of_read_matches_merge_of_changes_up_to_timestamp(spark, odd_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    pitching_version_history(session, odd_dir, str(tmp_path))
    epsilon = timedelta(microseconds=1)
    for timestamp in (DAYS[0] - epsilon, DAYS[0], DAYS[1] - epsilon, DAYS[1], DAYS[4]):
        expected_sql = build_merge_sql(f"changed_at <= '{timestamp}'")
        assert_matches_sql(
            read_pitching_as_of(session, str(tmp_path), timestamp),
            odd_dir,
            expected_sql,
        )


def test_with_next_value_spans_slices_of_hot_key(large_spark):
    df = large_spark.range(3000).selectExpr("if(id < 2000, 0, id DIV 10) AS key", "id")
    result_df = with_next_value(df, ["key"], "id", "next")
    assert len(result_df.inputFiles()) >= 5
    last_rows_df = result_df.filter(~F.col("next").eqNullSafe(F.col("id") + 1))
    assert_rows_equal(
        last_rows_df.select("id", "next"),
        [(last_id, None) for last_id in range(1999, 3000, 10)],
    )


def test_table_is_current_after_each_batch_and_needs_source_only_once(
    spark, odd_dir, tmp_path
):
    feed_df = read_table(spark, odd_dir, "pitching_feed")
    batches = split_feed_by_arrival(feed_df, DAYS[1:3])
    for source, batch_df, cutoff in zip(
        [odd_dir, {}, {}], batches, [*DAYS[1:3], DAYS[4]], strict=True
    ):
        merged_df = merge_feed_parts(spark, source, [batch_df], str(tmp_path))
        assert_matches_sql(
            merged_df, odd_dir, build_merge_sql(f"logged_at < '{cutoff}'")
        )
    invalid_changes_sql = """
        SELECT DISTINCT change_id FROM pitching_feed
        WHERE coalesce(op, '') NOT IN ('U', 'D')
           OR playerid IS NULL OR yearid IS NULL OR teamid IS NULL OR stint IS NULL
    """
    quarantine_df = read_parquet(spark, f"{tmp_path}/quarantine")
    assert_matches_sql(quarantine_df.select("change_id"), odd_dir, invalid_changes_sql)


@pytest.mark.parametrize(
    ("session", "stored_scans"), [("spark", 1), ("large_spark", 2)]
)
def test_single_scan_per_batch_yields_latest_and_all_invalid_changes(
    request, session, stored_scans, tmp_path
):
    stints = [
        (player, 2016, "AAA", 1, 9.0) for player in ("ann", "bob", "cy", None)
    ] * 2
    # Synthetic changes, each delivered twice. The invalid ones share keys and have later change IDs.
    feed_rows = changes(
        "change_id logged_at op playerid yearid era",
        (1, DAYS[0], "U", "ann", 2016, 1.0),
        (2, DAYS[0], "?", "ann", 2016, 2.0),
        (3, DAYS[0], None, "ann", 2016, 3.0),
        (4, DAYS[1], "D", "bob", 2016, None),
        (5, DAYS[1], "D", None, 2016, None),
        (6, DAYS[1], "U", None, 2016, 6.0),
        (7, DAYS[1], "U", "cy", None, 7.0),
    )
    pitching = rows("playerid yearid teamid stint era", *stints)
    source = write_tables(
        tmp_path / "source", pitching=pitching, pitching_feed=feed_rows * 2
    )
    spark = request.getfixturevalue(session)
    feed_df = read_table(spark, source, "pitching_feed")
    batches = split_feed_by_arrival(feed_df, DAYS[1:3])

    with recorded_plans() as plans:
        merged_df = merge_feed_parts(spark, source, batches, f"{tmp_path}/merged")

    assert count_file_scans(plans, "pitching_feed.parquet") == len(batches)
    # The last batch is empty. Without broadcast joins, a second scan detects hot keys.
    assert count_file_scans(plans, "merged/pitching/") == 2 * stored_scans
    assert_rows_equal(
        merged_df.select("playerid", "era", "change_id"),
        [("ann", 1.0, 1), *[("cy", 9.0, None), (None, 9.0, None)] * 2],
    )
    quarantine_df = read_parquet(spark, f"{tmp_path}/merged/quarantine")
    assert quarantine_df.columns == [*feed_df.columns, "reason"]
    invalid_df = feed_df.filter("change_id NOT IN (1, 4)").distinct()
    assert_rows_equal(quarantine_df.drop("reason"), invalid_df.collect())
