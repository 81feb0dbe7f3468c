"""Tests that per-task memory stays bounded as tables grow and that skewed keys are salted."""

import uuid

import pytest
from pyspark.sql import functions as F

from scorebook.operators import joins
from scorebook.operators.grouping import balanced_aggregate
from scorebook.plans.analytics import pay, seasons
from tests.support import assert_rows_equal

NUM_PLAYERS = 160_000


def make_synthetic_tables(spark, num_players: int) -> dict:
    """Build single-partition input tables with one row per player."""
    df = spark.range(num_players, numPartitions=1).selectExpr(
        "concat('p', id) AS playerid",
        "2000 AS yearid",
        "concat('t', id % 5) AS teamid",
        "'AL' AS lgid",
        "100D + id % 7 AS salary",
        "int(id % 3) AS g_p",
        *(f"int(id % 2) AS {name}" for name in ("g_1b", "g_2b", "g_3b", "g_ss", "gp")),
    )
    return dict.fromkeys(["salaries", "appearances", "allstar_full"], df)


def measure_peak_task_memory(spark, job, num_players: int) -> float:
    """Run the job and return the peak execution memory (hash tables, sorts) of any task, in bytes."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        job(spark, make_synthetic_tables(spark, num_players)).write.format("noop").mode(
            "append"
        ).save()
    finally:
        sc.removeJobTag(tag)
    scala_sc = sc._jsc.sc()
    tracker = sc.statusTracker()
    scala_sc.listenerBus().waitUntilEmpty()
    quantiles = sc._gateway.new_array(sc._jvm.double, 1)
    quantiles[0] = 1.0
    summaries = (
        scala_sc.statusStore().taskSummary(stage_id, 0, quantiles)
        for job_id in scala_sc.statusTracker().getJobIdsForTag(tag)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    return max(
        summary.get().peakExecutionMemory().head()
        for summary in summaries
        if summary.isDefined()
    )


@pytest.mark.parametrize(
    "job",
    [
        pay.salary_rollup_by_role,
        seasons.player_season_roles,
        seasons.paid_seasons,
        pay.top_earners_by_role,
    ],
)
def test_peak_task_memory_stays_bounded_as_input_grows(spark, monkeypatch, job):
    # Size tasks so that even the smaller input produces one full task per core.
    monkeypatch.setattr(
        joins, "ROWS_PER_TASK", NUM_PLAYERS // spark.sparkContext.defaultParallelism
    )
    baseline_peak, scaled_peak = (
        measure_peak_task_memory(spark, job, scale * NUM_PLAYERS) for scale in (1, 4)
    )
    assert scaled_peak < 1.25 * baseline_peak


@pytest.mark.parametrize("dominant", ["-1", "null"])
def test_skewed_key_is_detected_and_aggregated_exactly(large_spark, dominant):
    df = large_spark.range(3000, numPartitions=4).selectExpr(
        f"if(id % 3 = 0, {dominant}, id % 500) AS key", "id % 7 AS value"
    )
    agg_exprs = (
        F.sum("value").alias("total"),
        F.count_distinct("value").alias("different"),
    )
    expected = df.groupBy("key").agg(*agg_exprs).collect()
    assert_rows_equal(balanced_aggregate(df, ["key"], *agg_exprs), expected)
    salted_df = joins.KeyStats(df, ["key"]).with_salts(df)
    assert salted_df.filter(f"_salts > 1 AND key <=> {dominant}").count() == 1000
