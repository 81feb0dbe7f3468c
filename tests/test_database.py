"""Tests for JDBC reads, using the embedded Derby database bundled with Spark."""

import os
from dataclasses import replace

import pytest

from scorebook.errors import DatabaseConnectionError, EmptyExtractError, ExtractError
from scorebook.plans.loads.pitching_feed import MergedPitching
from scorebook.plans.loads.snapshot import source_snapshot_by_season
from scorebook.plans.reports.first_last_place import FIRST_LAST_PLACE
from scorebook.plans.reports.run import run_reports
from scorebook.sources.database import TABLE_NAMES, Database
from scorebook.sources.extracts import INDUCTIONS, RANKED_TEAMS, REGULAR_RECORDS
from scorebook.sources.tables import read_table
from scorebook.sql_definitions import load_sql_definition
from tests.season import EXPECTED_REPORT_LINES
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    query,
)


def populate_database(spark, source_dir: str, db_name: str) -> Database:
    """Load all tables into in-memory Derby, using the statistics database's table names."""
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", os.devnull)
    url = f"jdbc:derby:memory:{db_name}"
    connection = spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
    for table, db_table in TABLE_NAMES.items():
        df = read_table(spark, source_dir, table).withColumnRenamed("team_rank", "rank")
        df.toDF(*map(str.upper, df.columns)).write.jdbc(url, f"raw_{table}")
        # Spark stores text in Derby as CLOB, which can't be compared.
        columns = ", ".join(
            (
                f"CAST({column} AS VARCHAR(99)) AS {column}"
                if dtype == "string"
                else column
            )
            for column, dtype in df.dtypes
        )
        view_ddl = f"CREATE VIEW {db_table} AS SELECT {columns} FROM raw_{table}"
        connection.createStatement().execute(view_ddl)
    connection.close()
    return Database(url, partitions=4)


@pytest.fixture(scope="module")
def season_database(spark, season_dir) -> Database:
    return populate_database(spark, season_dir, "season")


@pytest.fixture(scope="module")
def odd_database(spark, odd_dir) -> Database:
    return populate_database(spark, odd_dir, "odd")


def test_reports_run_directly_from_database(spark, season_database, tmp_path):
    run_reports(spark, season_database, str(tmp_path))
    for name, lines in EXPECTED_REPORT_LINES.items():
        assert sorted((tmp_path / name).read_text().splitlines()) == sorted(lines)


@pytest.mark.parametrize(
    ("partitions", "splits"), [(1, {}), (7, {}), (4, {"pitching": "MOD(ABS(w), 4)"})]
)
def test_partitioned_read_does_not_drop_or_duplicate_rows(
    spark, odd_database, odd_dir, partitions, splits
):
    database = replace(odd_database, partitions=partitions, table_splits=splits)
    df = database.read_table(spark, "pitching")
    assert df.rdd.getNumPartitions() == partitions
    assert_rows_equal(df, query(odd_dir, "FROM pitching"))


def test_read_prunes_columns_and_pushes_down_predicates(spark, odd_database):
    plan = get_physical_plan(REGULAR_RECORDS.read(spark, odd_database))
    assert "*IsNotNull(ERA), *IsNotNull(W), *IsNotNull(L)" in plan
    assert "IPOUTS" not in plan


def test_snapshot_includes_all_database_tables(spark, odd_database, odd_dir):
    counts_df = source_snapshot_by_season(spark, odd_database)
    assert_matches_sql(counts_df, odd_dir, load_sql_definition("season_row_counts"))


def test_read_query_runs_native_sql(spark, season_database):
    df = season_database.read_query(
        spark, "SELECT yearID, AB FROM Teams WHERE AB > 300"
    )
    assert_rows_equal(df, [(2000, 310), (2000, 400)])


@pytest.mark.parametrize(
    ("statement", "expected"),
    [
        ("SELECT yearID FROM Teams WHERE AB < 0", EmptyExtractError),
        ("SELECT yearID FROM Stadiums", ExtractError),
        ("SELECT yearID, FROM Teams", ExtractError),
    ],
)
def test_empty_result_or_invalid_query_error_includes_sql(
    spark, season_database, statement, expected
):
    with pytest.raises(expected, match=statement):
        season_database.read_query(spark, statement)


@pytest.mark.parametrize(
    "url", ["jdbc:derby:memory:absent", "jdbc:no-such-kind:baseball"]
)
def test_connection_error_includes_query_but_not_url(spark, url):
    with pytest.raises(
        DatabaseConnectionError, match="SELECT teamid, yearid, team_rank"
    ) as exc_info:
        RANKED_TEAMS.read(spark, Database(url))
    assert str(RANKED_TEAMS) in str(exc_info.value)
    assert "SQLSTATE" in str(exc_info.value) and url not in str(exc_info.value)


def test_inductions_exclude_space_padded_flag_matched_by_database(
    spark, season_database
):
    ballots = "VALUES ('a', 2000, CAST('Y' AS VARCHAR(9))), ('b', 2000, 'Y '), ('c', 2000, 'y')"
    subquery = f"(SELECT * FROM ({ballots}) AS ballots (playerID, yearID, inducted))"
    database = replace(season_database, table_names={"hall_of_fame": subquery})
    assert (
        database.read_table(spark, "hall_of_fame").filter("inducted = 'Y'").count() == 2
    )
    assert_rows_equal(INDUCTIONS.read(spark, database), [("a", 2000)])


@pytest.mark.parametrize("divisor", ["AB - AB", "AB - 310"])
def test_fetch_error_includes_extract_name(spark, season_database, divisor):
    subquery = f"(SELECT teamID, yearID, Rank, AB / ({divisor}) AS AB FROM Teams)"
    database = replace(season_database, partitions=1, table_names={"teams": subquery})
    with pytest.raises(ExtractError, match="Faulty query extract 'teams_ranked'"):
        FIRST_LAST_PLACE.run(spark, database)


def test_merge_initial_load_error_includes_extract_name(
    spark, season_database, tmp_path
):
    columns = "playerID, yearID, teamID, lgID, stint, W, L, G, IPouts, ER, BB, SO"
    subquery = f"(SELECT {columns}, ERA / (W - W) AS ERA FROM Pitching)"
    failing_database = replace(
        season_database, partitions=1, table_names={"pitching": subquery}
    )
    with pytest.raises(ExtractError, match="Faulty query extract 'pitching'"):
        MergedPitching(spark, failing_database, str(tmp_path)).read()
    with pytest.raises(DatabaseConnectionError, match="extract 'pitching'"):
        MergedPitching(
            spark, Database("jdbc:derby:memory:absent"), str(tmp_path)
        ).read()
    assert not MergedPitching(spark, season_database, str(tmp_path)).read().isEmpty()


def test_password_is_in_connection_options_but_not_repr():
    # These are dummy credentials.
    database = Database(
        "jdbc:mysql://db.example.com/baseball", "reporter", "made-up-password"
    )
    options = database.connection_options()
    assert (options["password"], options["useCursorFetch"]) == (
        "made-up-password",
        "true",
    )
    assert "made-up-password" not in repr(database)
