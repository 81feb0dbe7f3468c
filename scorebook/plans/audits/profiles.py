"""Data profiling for the source tables: null counts, duplicate keys and hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.expressions import column_named
from scorebook.operators.grouping import union_with_label
from scorebook.operators.joins import lookup_join
from scorebook.session import run_concurrently
from scorebook.sources.tables import (
    NATURAL_KEYS,
    STATISTICS_TABLES,
    Source,
    read_table,
    read_tables,
)
from scorebook.workspace import store

# Common key columns, so that audits of different tables share one output schema.
SHARED_KEY_TYPES = {"playerid": "string", "yearid": "int", "teamid": "string"}

HOT_KEY_TABLES = ("appearances", "salaries", "pitching")
HOT_KEY_COLUMNS = ("playerid", "yearid", "teamid", "lgid")

# Minimum estimated share for a value to be reported. The sketch error is below 3.5 / SKETCH_SIZE,
# so a true share of 1% is always reported and one below 0.5% never is. At most MAX_REPORTED_VALUES
# values can each account for 0.5% of the rows.
HOT_KEY_SHARE = 0.0075
SKETCH_SIZE = 3000
MAX_REPORTED_VALUES = 200
SKETCHES_PER_MERGE = 1000


def build_shared_key_columns(key: Sequence[str]) -> list[Column]:
    """Build the `SHARED_KEY_TYPES` columns, using a typed null for any that is not in `key`."""
    return [
        (F.col(name) if name in key else F.lit(None)).cast(data_type).alias(name)
        for name, data_type in SHARED_KEY_TYPES.items()
    ]


def count_nulls(df: DataFrame) -> DataFrame:
    """Return one row per column with `row_count`, `null_count` and `null_share`, in one pass."""
    non_null_counts = F.array(*(F.count(column_named(name)) for name in df.columns))
    counts_by_column = F.map_from_arrays(F.lit(df.columns), non_null_counts)
    return (
        df.agg(F.count("*").alias("row_count"), counts_by_column.alias("by_name"))
        .select(F.explode("by_name").alias("column_name", "value_count"), "row_count")
        .withColumn("null_count", F.col("row_count") - F.col("value_count"))
        .withColumn("null_share", F.try_divide("null_count", "row_count"))
        .drop("value_count")
    )


def source_null_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count the nulls in every source column, to see what the reports will drop or fail on."""
    tables = read_tables(spark, source, STATISTICS_TABLES)
    return union_with_label(
        "table_name", {name: count_nulls(df) for name, df in tables.items()}
    )


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `row_count` and number of distinct rows (`versions`).

    Most keys are unique. Key hashes are cheap to shuffle, so they are counted first to filter out
    unique keys, and full rows are compared only for the remaining candidates.
    """
    hashed_df = df.withColumn("_hash", F.xxhash64(*key))
    duplicate_hashes = store(
        hashed_df.groupBy("_hash").count().filter(F.col("count") > 1)
    )
    return (
        lookup_join(hashed_df, duplicate_hashes, ["_hash"], "left_semi")
        .groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(*key)
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("versions"))
        .filter(F.col("row_count") > 1)
    )


def source_duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """List duplicate natural keys; `versions` is 1 for exact duplicates and higher for conflicts.

    `detail` holds the key column other than player, season and team, such as the stint.
    """

    def audit_table(table: str) -> DataFrame:
        key = NATURAL_KEYS[table]
        detail = next(
            (F.col(name) for name in key if name not in SHARED_KEY_TYPES), F.lit(None)
        )
        return find_duplicate_keys(read_table(spark, source, table), key).select(
            *build_shared_key_columns(key),
            detail.cast("string").alias("detail"),
            "row_count",
            "versions"
        )

    duplicate_dfs = run_concurrently(spark, audit_table, STATISTICS_TABLES)
    return union_with_label("table_name", dict(zip(STATISTICS_TABLES, duplicate_dfs)))


def find_frequent_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the values that account for a large share of a column's non-null rows.

    Each task builds a fixed-size frequent-items sketch per column, and only sketches are shuffled.
    They are merged in two stages, so that no single task has to merge all of them.
    """
    merge_group = F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE).alias("merger")
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("value"), F.lit(SKETCH_SIZE)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(SKETCH_SIZE)
    )
    top_values = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(MAX_REPORTED_VALUES)
    )
    return (
        df.select(merge_group, *(F.col(name).cast("string") for name in columns))
        .unpivot("merger", list(columns), "column_name", "value")
        .filter(F.isnotnull("value"))
        .groupBy("column_name", "merger")
        .agg(F.count("*").alias("filled_rows"), sketch.alias("sketch"))
        .groupBy("column_name")
        .agg(F.sum("filled_rows").alias("filled_rows"), top_values.alias("frequent"))
        .select("*", F.inline("frequent").alias("key_value", "estimated_rows"))
        .filter(F.col("estimated_rows") >= HOT_KEY_SHARE * F.col("filled_rows"))
        .select("column_name", "key_value", "filled_rows", "estimated_rows")
    )


def approx_hot_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find key values that account for about 1% or more of a table and can skew its joins."""
    tables = read_tables(spark, source, HOT_KEY_TABLES)
    hot_keys = {
        name: find_frequent_values(df, HOT_KEY_COLUMNS) for name, df in tables.items()
    }
    return union_with_label("table_name", hot_keys)
