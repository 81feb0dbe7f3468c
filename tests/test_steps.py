"""Tests for report steps and nearest-neighbour search, using hand-computed examples."""

from dataclasses import replace

import pytest

from scorebook.errors import EmptyExtractError
from scorebook.operators import neighbours
from scorebook.plans.models.similarity import similar_pitchers
from scorebook.plans.reports.average_salaries import AVERAGE_SALARIES
from scorebook.plans.reports.steps import (
    postseason_team_totals,
    salary_by_season_and_role,
)
from tests.support import assert_rows_equal
from tests.tables import rows, write_tables


def test_team_totals_require_regular_and_postseason_rows(spark, tmp_path):
    def make_stints(*teams: str | None) -> list[dict]:
        return rows(
            "playerid yearid teamid era w l",
            *(("a", 2000, t, 2.0, 1, 0) for t in teams)
        )

    regular = make_stints("both", "both", "regular", None)
    postseason = make_stints("both", "post", None)
    source = write_tables(tmp_path, pitching=regular, pitching_post=postseason)
    expected = [("a", 2000, "both", 2, 4.0, 2, 0, 1, 2.0, 1, 0)]
    assert_rows_equal(postseason_team_totals(spark, source), expected)


def test_role_with_only_null_salaries_is_retained(spark, tmp_path):
    games = [("a", 2000, 9, 0, 0, 0, 0), *[("b", 2000, 0, 9, 0, 0, 0)] * 2]
    source = write_tables(
        tmp_path,
        salaries=rows("playerid yearid salary", ("a", 2000, None), ("b", 2000, 5.0)),
        appearances=rows("playerid yearid g_p g_1b g_2b g_3b g_ss", *games),
    )
    avg_salaries_df = salary_by_season_and_role(spark, source)
    assert dict(avg_salaries_df.dtypes)["pairs"] == "bigint"
    assert_rows_equal(
        avg_salaries_df, [(2000, "Pitching", 0, None), (2000, "Fielding", 2, 5.0)]
    )


def test_empty_extract_raises_before_transform_runs(spark, empty_dir):
    report = replace(AVERAGE_SALARIES, transform=lambda *_: pytest.fail("computed"))
    with pytest.raises(EmptyExtractError, match="salaries"):
        report.run(spark, empty_dir)


def test_nearest_neighbours_are_independent_of_slice_size(
    large_spark, larger_dir, monkeypatch
):
    expected = similar_pitchers(large_spark, larger_dir).collect()
    monkeypatch.setattr(neighbours, "POINTS_PER_SLICE", 7)
    assert_rows_equal(similar_pitchers(large_spark, larger_dir), expected)
