"""Cleaning deduplicates valid rows and quarantines all other rows unchanged."""

import pytest

from scorebook.plans.loads.cleaning import clean_source_tables
from scorebook.sources.tables import (
    PLAYER_TABLES,
    STATISTICS_TABLES,
    read_parquet,
    read_table,
)
from tests.support import assert_rows_equal, recorded_plans, count_file_scans
from tests.tables import rows, write_tables

SALARIES = rows(
    "playerid yearid teamid salary",
    *[("ann", 2000, "A", 1.0)] * 3,
    ("ann", 2000, "A", None),
    *[("ANN", 2000, "A", 1.0)] * 2,
    (" ann", 2000, "B", 2.0),
    ("Ann", 2000, None, 3.0),
    *[("unknown", 2000, "A", 4.0)] * 2,
    ("UNKNOWN", 2000, "A", 4.0),
    ("", None, "A", 5.0),
)
TEAMS = rows(
    "teamid yearid ab", ("A", 2000, 1), ("A", 2000, 1), ("A", 2000, 2), (None, 2000, 3)
)


def test_cleaning_keeps_or_quarantines_every_row_and_is_idempotent(spark, tmp_path):
    source = write_tables(tmp_path / "source", salaries=SALARIES, teams=TEAMS)
    clean_dir = str(tmp_path / "clean")

    assert_rows_equal(
        clean_source_tables(spark, source, clean_dir),
        [
            ("salaries", 2000, 11, 1, 3, 4, 3, 5, 1),
            ("salaries", None, 1, 1, 0, 0, 0, 0, 0),
            ("teams", 2000, 4, 1, 0, 1, 2, 0, 0),
        ],
    )
    for table in STATISTICS_TABLES:
        assert (
            read_table(spark, clean_dir, table).dtypes
            == read_table(spark, source, table).dtypes
        )
    expected = [("ann", "A", 1.0), ("ann", "A", None), ("ann", "B", 2.0)]
    assert_rows_equal(
        read_table(spark, clean_dir, "salaries").select("playerid", "teamid", "salary"),
        expected,
    )
    quarantine_df = read_parquet(spark, f"{clean_dir}/quarantine")
    assert_rows_equal(
        quarantine_df.select("table_name", "playerid", "salary", "ab", "verdict"),
        [
            *[
                ("salaries", "ann", 1.0, None, "copy"),
                ("salaries", "ANN", 1.0, None, "copy"),
            ]
            * 2,
            ("salaries", "Ann", 3.0, None, "null_key"),
            *[("salaries", "unknown", 4.0, None, "unidentified")] * 2,
            ("salaries", "UNKNOWN", 4.0, None, "unidentified"),
            ("salaries", "", 5.0, None, "null_key"),
            ("teams", None, None, 1, "copy"),
            ("teams", None, None, 3, "null_key"),
        ],
    )
    id_mappings = [
        ("ANN", "ann"),
        (" ann", "ann"),
        ("Ann", "ann"),
        ("UNKNOWN", "unknown"),
    ]
    assert_rows_equal(read_parquet(spark, f"{clean_dir}/respellings"), id_mappings)

    rerun_df = clean_source_tables(spark, clean_dir, clean_dir)
    assert_rows_equal(
        rerun_df,
        [("salaries", 2000, 3, 0, 0, 0, 3, 0, 1), ("teams", 2000, 2, 0, 0, 0, 2, 0, 0)],
    )
    assert_rows_equal(
        read_table(spark, clean_dir, "salaries").select("playerid", "teamid", "salary"),
        expected,
    )
    assert read_parquet(spark, f"{clean_dir}/quarantine").isEmpty()


def test_scans_each_player_table_twice_and_ranks_id_variants_once(spark, tmp_path):
    source = write_tables(tmp_path, salaries=SALARIES, teams=TEAMS)
    with recorded_plans() as plans:
        clean_source_tables(spark, source).collect()
    assert count_file_scans(plans, "usual_id:string,_count") == 2 * len(PLAYER_TABLES)
    assert "".join(plans).count("Window [") == len(PLAYER_TABLES)


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_handles_null_ids_blank_ids_and_rows_with_only_rare_id_variants(
    request, session, tmp_path
):
    salaries = rows(
        "playerid yearid teamid salary",
        *[(None, None, None, None)] * 2,
        (None, 2000, "A", 1.0),
        ("", 2000, "A", 1.0),
        (" ", 2000, "A", 1.0),
        *(("ann", 2000, team, 1.0) for team in "AB"),
        *((variant, 2000, "C", None) for variant in ("ANN", "Ann")),
        *[("bob", 2000, "A", None)] * 50,
        ("cy", 2000, "A", None),
    )
    spark = request.getfixturevalue(session)
    clean_dir = str(tmp_path / "clean")
    source = write_tables(tmp_path / "source", salaries=salaries)

    assert_rows_equal(
        clean_source_tables(spark, source, clean_dir),
        [
            ("salaries", 2000, 58, 1, 1, 50, 6, 2, 4),
            ("salaries", None, 2, 2, 0, 0, 0, 0, 0),
        ],
    )
    assert_rows_equal(
        read_table(spark, clean_dir, "salaries").select("playerid", "teamid"),
        [
            (" ", "A"),
            ("ann", "A"),
            ("ann", "B"),
            ("ann", "C"),
            ("bob", "A"),
            ("cy", "A"),
        ],
    )
    assert_rows_equal(
        read_parquet(spark, f"{clean_dir}/quarantine")
        .groupBy("playerid", "verdict")
        .count(),
        [
            (None, "null_key", 3),
            ("", "unidentified", 1),
            ("Ann", "copy", 1),
            ("bob", "copy", 49),
        ],
    )
