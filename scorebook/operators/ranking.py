"""Exact ranks and order statistics within groups that may be far too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.operators.joins import lookup_join
from scorebook.workspace import materialize, store

# Maximum number of values per group to collect in a single task.
MAX_GATHERED_ROWS = 10_000

Order = Sequence[Column | str]


def top_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    order: Order,
    count: int,
    ties: bool = False,
) -> DataFrame:
    """Return the top `count` rows of each group, with their rank as `place`.

    With `ties`, equal rows share a rank. Spark applies the limit in every task before the
    shuffle, so only candidate rows are shuffled.
    """
    rank = (F.rank() if ties else F.row_number()).over(
        Window.partitionBy(*group_keys).orderBy(*order)
    )
    return df.withColumn("place", rank).filter(F.col("place") <= count)


def with_running_total(
    df: DataFrame,
    group_keys: Sequence[str],
    order: Order,
    amount: Column,
    /,
    **group_sums: Column,
) -> DataFrame:
    """Add `running_total`, the cumulative sum of `amount` per group, including the current row.

    `order` must be unique within a group, and group keys must not be null. Each keyword argument
    adds a column with the sum of its expression over the whole group.

    Rows are range-partitioned into evenly sized partitions. Each partition is summed independently
    and then offset by the totals of the preceding partitions, so no task sorts a whole group.
    """
    partitioned_df = _with_range_partition_id(df, [*group_keys, *order])
    partition_keys = [*group_keys, "_slice"]

    partition_totals = partitioned_df.groupBy(*partition_keys).agg(
        F.sum(amount).alias("_sum"),
        *(F.sum(expr).alias(name) for name, expr in group_sums.items()),
    )
    group_window = Window.partitionBy(*group_keys)
    offsets = partition_totals.select(
        *partition_keys,
        (F.sum("_sum").over(group_window.orderBy("_slice")) - F.col("_sum")).alias(
            "_before"
        ),
        *(F.sum(name).over(group_window).alias(name) for name in group_sums),
    )

    partition_window = Window.partitionBy(*partition_keys).orderBy(*order)
    cumulative_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        partitioned_df.withColumn("_within", F.sum(amount).over(cumulative_window))
        .join(offsets, partition_keys)
        .withColumn("running_total", F.col("_before") + F.col("_within"))
        .select(*df.columns, "running_total", *group_sums)
    )


def _with_range_partition_id(df: DataFrame, order: Order) -> DataFrame:
    partitioned_df = df.repartitionByRange(*order)
    # Range boundaries are sampled, so materialize to keep partition ids stable across reuse.
    return materialize(partitioned_df.withColumn("_slice", F.spark_partition_id()))


def with_next_value(
    df: DataFrame, group_keys: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Add the group's next higher `value_col` as the column `name`, which is null for the maximum.

    Values must be unique within a group, and neither keys nor values may be null. Each range
    partition is sorted independently. If a group continues in a later partition, its first value
    there is joined in.
    """
    partitioned_df = _with_range_partition_id(df, [*group_keys, value_col])
    partition_keys = [*group_keys, "_slice"]
    partition_mins = partitioned_df.groupBy(*partition_keys).agg(
        F.min(value_col).alias(value_col)
    )
    next_min = F.lead(value_col).over(Window.partitionBy(*group_keys).orderBy("_slice"))
    # Only one group can span each boundary, so this has fewer rows than there are partitions.
    boundary_values = partition_mins.select(
        *partition_keys, next_min.alias("_beyond")
    ).filter(F.isnotnull("_beyond"))
    next_in_partition = F.lead(value_col).over(
        Window.partitionBy(*partition_keys).orderBy(value_col)
    )
    return partitioned_df.join(
        F.broadcast(boundary_values), partition_keys, "left"
    ).select(*df.columns, F.coalesce(next_in_partition, "_beyond").alias(name))


def with_row_number(
    df: DataFrame, group_keys: Sequence[str], order: Order
) -> DataFrame:
    """Add the 1-based row number within each group as `place`; see `with_running_total`."""
    numbered_df = with_running_total(df, group_keys, order, F.lit(1))
    return numbered_df.withColumnRenamed("running_total", "place")


def value_distribution(
    df: DataFrame, group_keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return a frequency table for order statistics, with one row per group and distinct value.

    `copies` is the value's frequency and `at_or_below` its cumulative frequency. `group_rows` and
    `group_total` are the group's row count and sum of values. Neither keys nor values may be null.
    """
    value_counts = df.groupBy(*group_keys, value_col).agg(F.count("*").alias("copies"))
    frequency = F.col("copies")
    return with_running_total(
        value_counts,
        group_keys,
        [value_col],
        frequency,
        group_rows=frequency,
        group_total=frequency * F.col(value_col),
    ).withColumnRenamed("running_total", "at_or_below")


def lower_middle(value_col: str) -> Column:
    """Return an aggregate expression for the lower median of a `value_distribution`."""
    return F.min(
        F.when(2 * F.col("at_or_below") >= F.col("group_rows"), F.col(value_col))
    )


def upper_middle(value_col: str) -> Column:
    """Return an aggregate expression for the upper median of a `value_distribution`."""
    return F.min(
        F.when(2 * F.col("at_or_below") > F.col("group_rows"), F.col(value_col))
    )


def lower_median(df: DataFrame, group_keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's exact `median`, using the lower middle value for even-sized groups.

    Designed for skewed data with many small groups and a few very large ones. Small groups are
    collected and sorted in memory; only large groups use the more expensive `value_distribution`.
    """

    def compute_in_memory_median(small_groups_df: DataFrame) -> DataFrame:
        median_index = F.floor((F.count(value_col) - 1) / 2).cast("int")
        sorted_values = F.sort_array(F.collect_list(value_col))
        return small_groups_df.groupBy(*group_keys).agg(
            F.get(sorted_values, median_index).alias("median")
        )

    skewed_keys = store(
        df.groupBy(*group_keys).count().filter(F.col("count") > MAX_GATHERED_ROWS)
    )
    if skewed_keys.row_count == 0:
        return compute_in_memory_median(df)
    distribution = value_distribution(
        lookup_join(df, skewed_keys, group_keys, "left_semi"), group_keys, value_col
    )
    return compute_in_memory_median(
        lookup_join(df, skewed_keys, group_keys, "left_anti")
    ).unionByName(
        distribution.groupBy(*group_keys).agg(lower_middle(value_col).alias("median"))
    )
