"""Combine tables using unions and aggregations instead of joins."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.operators.joins import KeyStats


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by an aggregation on the shared key can replace a many-to-many join and
    aggregation, with one shuffle and no sort. Row pairs are never materialized, and partial
    aggregation reduces a skewed key to one row per task before the shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Like `union_by_name`, but prepend a `label_col` column naming each row's source DataFrame."""
    return union_by_name(
        *(df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items())
    )


def balanced_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    *agg_exprs: Column,
    sizes: KeyStats | None = None
) -> DataFrame:
    """Compute `groupBy(*keys).agg(*agg_exprs)` for tables with nearly as many groups as rows.

    Rows are first repartitioned by key, with the partition count scaled to the row count so the
    number of groups per task stays bounded. Skewed keys use map-side partial aggregation instead.

    `sizes` may be computed on a subset of the keys and across several tables. If no key is skewed,
    results that share the same `sizes` can be joined by `skew_aware_join` without another shuffle.
    """
    sizes = sizes or KeyStats(df, keys)

    def repartition_and_aggregate(subset: DataFrame) -> DataFrame:
        return (
            subset.repartition(sizes.tasks, *sizes.keys).groupBy(*keys).agg(*agg_exprs)
        )

    if not sizes.has_heavy_keys:
        return repartition_and_aggregate(df)
    annotated = sizes.with_salts(df)
    is_skewed = F.col("_salts") > 1
    skewed_groups = annotated.filter(is_skewed).groupBy(*keys).agg(*agg_exprs)
    return union_by_name(
        repartition_and_aggregate(annotated.filter(~is_skewed)), skewed_groups
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order`. Each task shuffles only one row per key."""
    values = F.struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(F.max_by(values, F.struct(*order)).alias("_latest"))
    return latest.select(*keys, "_latest.*")
