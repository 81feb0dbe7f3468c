"""Data skew: a hot key holds a third of each table. Its 10^10 join pairs must be counted without being materialized."""

import pytest

from scorebook.plans.analytics.networks import hall_of_fame_distance, teammate_groups
from scorebook.plans.audits.report_checks import salary_join_accounting
from scorebook.plans.reports.average_salaries import AVERAGE_SALARIES
from scorebook.plans.reports.hall_of_fame_pitchers import HALL_OF_FAME_PITCHERS
from scorebook.plans.reports.top_ten_pitchers import TOP_TEN_PITCHERS
from tests.support import assert_rows_equal

HOT_KEY_ROW_COUNT = 100_000
OTHER_ROW_COUNT = 2 * HOT_KEY_ROW_COUNT


@pytest.fixture
def tables(large_spark):
    """Build one team season with HOT_KEY_ROW_COUNT identical rows for 'ace' and one for each other pitcher."""
    df = large_spark.range(HOT_KEY_ROW_COUNT + OTHER_ROW_COUNT).selectExpr(
        "if(id % 3 = 0, 'ace', concat('p', id)) AS playerid",
        "if(id % 3 = 0, 900D, 100D) AS salary",
        "if(id % 3 = 0, 1D, 6D) AS era",
        "2000 AS yearid",
        "'AAA' AS teamid",
        *(f"1 AS {name}" for name in ("g_p", "gp", "w", "l")),
        *(f"0 AS {name}" for name in ("g_1b", "g_2b", "g_3b", "g_ss")),
        "if(id % 3 = 0, 'Y', 'N') AS inducted",
    )
    table_names = [
        "salaries",
        "appearances",
        "pitching",
        "pitching_post",
        "allstar_full",
        "hall_of_fame",
    ]
    return dict.fromkeys(table_names, df)


def test_average_salary_includes_every_join_pair(large_spark, tables):
    pair_count = HOT_KEY_ROW_COUNT**2 + OTHER_ROW_COUNT
    mean = (900 * HOT_KEY_ROW_COUNT**2 + 100 * OTHER_ROW_COUNT) / pair_count
    assert_rows_equal(
        AVERAGE_SALARIES.compute(large_spark, tables), [(2000, None, mean)]
    )
    audit_df = salary_join_accounting(large_spark, tables)
    assert_rows_equal(
        audit_df.select("pairs", "max_pairs"), [(pair_count, HOT_KEY_ROW_COUNT)]
    )


def test_pitcher_reports_count_hot_key_player_once(large_spark, tables):
    assert_rows_equal(
        HALL_OF_FAME_PITCHERS.compute(large_spark, tables),
        [("ace", 1.0, HOT_KEY_ROW_COUNT, 2000)],
    )
    top_ten_df = TOP_TEN_PITCHERS.compute(large_spark, tables)
    assert_rows_equal(top_ten_df.drop("Player"), [(2000, 5.5, 0.5, 5.5, 0.5)] * 10)


def test_large_roster_connects_all_players(large_spark, tables):
    groups_df = (
        teammate_groups(large_spark, tables).groupBy("group_id", "group_size").count()
    )
    assert_rows_equal(groups_df, [("ace", OTHER_ROW_COUNT + 1, OTHER_ROW_COUNT + 1)])
    distances_df = (
        hall_of_fame_distance(large_spark, tables)
        .groupBy("distance", "nearest")
        .count()
    )
    assert_rows_equal(distances_df, [(0, "ace", 1), (1, "ace", OTHER_ROW_COUNT)])
