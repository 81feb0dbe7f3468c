"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from scorebook.plans.analytics import pay, pitching
from scorebook.plans.reports.average_salaries import AVERAGE_SALARIES
from scorebook.plans.reports.first_last_place import FIRST_LAST_PLACE
from scorebook.plans.reports.hall_of_fame_pitchers import HALL_OF_FAME_PITCHERS
from scorebook.plans.reports.run import REPORTS
from scorebook.plans.reports.top_ten_pitchers import TOP_TEN_PITCHERS
from tests.support import get_physical_plan

RECORD_SCAN = (
    "playerid yearid teamid w l era",
    "IsNotNull(era), IsNotNull(w), IsNotNull(l)",
)

# Expected scan columns and pushed-down filters for each extract.
EXPECTED_SCANS = {
    "salaries": ("playerid yearid salary", ""),
    "appearances": ("playerid yearid g_p g_1b g_2b g_3b g_ss", ""),
    "inductions": (
        "playerid yearid inducted",
        "IsNotNull(inducted), EqualTo(inducted,Y)",
    ),
    "allstar_games": ("playerid yearid gp", "IsNotNull(gp), EqualTo(gp,1)"),
    "pitching": ("playerid yearid era", ""),
    "pitching_complete": RECORD_SCAN,
    "post_complete": RECORD_SCAN,
    "teams_ranked": (
        "teamid yearid team_rank ab",
        "IsNotNull(team_rank), IsNotNull(ab)",
    ),
}

EXTRACTS = [extract for report in REPORTS for extract in report.extracts]


@pytest.mark.parametrize("extract", EXTRACTS, ids=lambda extract: extract.name)
def test_extract_uses_column_pruning_and_predicate_pushdown(spark, sample_dir, extract):
    plan = get_physical_plan(extract.read(spark, sample_dir))
    ((filters, schema),) = re.findall(
        r"PushedFilters: \[(.*)\], ReadSchema: struct<(.*)>", plan
    )
    assert (" ".join(re.findall(r"(\w+):", schema)), filters) == EXPECTED_SCANS[
        extract.name
    ]


def test_inductee_semi_join_prefilter_applies_only_when_broadcastable(
    spark, large_spark, sample_dir
):
    assert (
        get_physical_plan(HALL_OF_FAME_PITCHERS.compute(spark, sample_dir)).count(
            "LeftSemi"
        )
        == 2
    )
    assert "Broadcast" not in get_physical_plan(
        HALL_OF_FAME_PITCHERS.compute(large_spark, sample_dir)
    )


@pytest.mark.parametrize(
    ("report", "shuffles"),
    [(AVERAGE_SALARIES, 2), (TOP_TEN_PITCHERS, 3), (FIRST_LAST_PLACE, 0)],
)
def test_report_avoids_shuffle_joins(spark, sample_dir, report, shuffles):
    plan = get_physical_plan(report.compute(spark, sample_dir))
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    "job",
    [TOP_TEN_PITCHERS.compute, pay.top_earners_by_role, pitching.league_era_leaders],
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, job):
    assert re.search(
        r"WindowGroupLimit .*, 10, Partial", get_physical_plan(job(spark, sample_dir))
    )
