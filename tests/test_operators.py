"""Tests that skew-resistant operators match Spark's built-ins and spread hot keys across tasks."""

import statistics
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from scorebook.operators import joins
from scorebook.operators.changes import ChangeSet
from scorebook.operators.copies import repeat_rows
from scorebook.operators.joins import IterativeJoin, lookup_join
from scorebook.operators.ranking import lower_median, top_per_group, with_row_number
from scorebook.workspace import store
from tests.support import assert_rows_equal, get_physical_plan


def make_skewed_df(session):
    """Return 900 rows, of which two thirds are duplicates of one row and some have a null key."""
    key_expr = "CASE WHEN id % 3 > 0 THEN 0 WHEN id % 90 > 0 THEN id % 100 END AS key"
    return session.range(900, numPartitions=20).selectExpr(
        key_expr, "if(id % 3 > 0, 0, id) AS value"
    )


def make_lookup_df(session):
    return session.range(0, 60, 2).selectExpr("int(id) AS key", "id * 10 AS found")


def get_max_partition_share(df) -> float:
    partition_sizes = Counter(
        partition_id for (partition_id,) in df.select(F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(spark, large_spark, how):
    expected = make_skewed_df(spark).join(make_lookup_df(spark), "key", how).collect()
    for session in (spark, large_spark):
        lookup = store(make_lookup_df(session))
        assert_rows_equal(
            lookup_join(make_skewed_df(session), lookup, ["key"], how), expected
        )


def test_lookup_join_broadcasts_small_lookup_and_otherwise_spreads_duplicates(
    spark, large_spark
):
    broadcast_join_df = lookup_join(
        make_skewed_df(spark), store(make_lookup_df(spark)), ["key"]
    )
    assert "hashpartitioning" not in get_physical_plan(broadcast_join_df)
    skewed_df = make_skewed_df(large_spark)
    lookup = store(make_lookup_df(large_spark))
    assert get_max_partition_share(skewed_df.join(lookup.rows, "key", "left")) > 0.66
    assert (
        get_max_partition_share(lookup_join(skewed_df, lookup, ["key"], "left")) < 0.4
    )


def test_iterative_join_unpersists_on_exit(large_spark):
    skewed_df = make_skewed_df(large_spark)
    lookup_df = make_lookup_df(large_spark)
    with IterativeJoin(skewed_df, ["key"]) as joiner:
        for right_df in (lookup_df, lookup_df.filter("key > 10")):
            assert_rows_equal(
                joiner.join(right_df, fits_broadcast=False),
                skewed_df.join(right_df, "key").collect(),
            )
        assert "InMemoryRelation" in get_physical_plan(joiner.placed_rows)
    assert "InMemoryRelation" not in get_physical_plan(joiner.placed_rows)


def test_change_set_preserves_unchanged_rows_inside_and_outside_its_seasons(
    spark, large_spark
):
    schema = "playerid string, yearid int"
    changed_keys = [("ann", 2001), ("ann", 2003)]
    unchanged_keys = [
        ("ann", 2000),
        ("ann", 2002),
        ("ann", None),
        (None, 2001),
        ("bob", 2003),
    ]
    for session in (spark, large_spark):
        target_df = session.createDataFrame((changed_keys + unchanged_keys) * 2, schema)
        changes_df = session.createDataFrame(changed_keys, schema).selectExpr(
            "*", "stack(2, 2, 1) AS n"
        )
        change_set = ChangeSet(changes_df, ["playerid", "yearid"], order=["n"])
        assert_rows_equal(change_set.rows, [(*key, 2) for key in changed_keys])
        assert_rows_equal(change_set.untouched(target_df), unchanged_keys * 2)
        candidate_keys = set(map(tuple, change_set.candidates(target_df).collect()))
        assert (
            set(changed_keys) <= candidate_keys and ("ann", 2000) not in candidate_keys
        )


def test_row_numbers_are_consecutive_across_range_partitions(large_spark):
    columns = ("least(id % 9, 2) AS part", "nullif(id % 7, 3) AS score", "id")
    df = large_spark.range(500).selectExpr(*columns)
    window = Window.partitionBy("part").orderBy(F.desc("score"), "id")
    expected = df.withColumn("place", F.row_number().over(window)).collect()
    assert_rows_equal(with_row_number(df, ["part"], [F.desc("score"), "id"]), expected)


def test_top_per_group_optionally_keeps_ties(spark):
    df = spark.createDataFrame(
        [("a", score) for score in (1, 2, 2, 3)], "part string, score int"
    )
    assert_rows_equal(
        top_per_group(df, ["part"], ["score"], 2), [("a", 1, 1), ("a", 2, 2)]
    )
    with_ties_df = top_per_group(df, ["part"], ["score"], 2, ties=True)
    assert_rows_equal(with_ties_df, [("a", 1, 1), ("a", 2, 2), ("a", 2, 2)])


def test_lower_median_is_exact_for_small_and_large_groups(large_spark):
    groups = {
        size: [float(n * n % 17) for n in range(size)]
        for size in (1, 2, 20, 21, 22, 301)
    }
    data = [(size, value) for size, values in groups.items() for value in values]
    df = large_spark.createDataFrame(data, "size int, value double")
    expected = [
        (size, statistics.median_low(values)) for size, values in groups.items()
    ]
    assert_rows_equal(lower_median(df, ["size"], "value"), expected)


def test_repeat_rows_spreads_large_counts_across_partitions(large_spark):
    counts = {"none": 0, "one": 1, "chunk": 20, "more": 21, "many": 999}
    counts_df = large_spark.createDataFrame(list(counts.items()), "name string, n int")
    repeated_df = repeat_rows(counts_df, "n")
    assert Counter(name for (name,) in repeated_df.collect()) == Counter(counts)
    assert get_max_partition_share(repeated_df) < 0.4
