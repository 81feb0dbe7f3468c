"""Validate pitching rows and quarantine those that fail the null or key checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.expressions import all_of, all_not_null
from scorebook.operators.copies import repeat_rows
from scorebook.operators.grouping import union_by_name
from scorebook.operators.joins import lookup_join
from scorebook.sinks.parquet_tables import commit_tables
from scorebook.sources.tables import NATURAL_KEYS, Source, read_table
from scorebook.workspace import materialize, make_unique_path, store

METRIC_COLUMNS = ("era", "w", "l")


def split_clean_rows(
    df: DataFrame, key_columns: Sequence[str], metric_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into clean rows (no nulls, unique keys) and rejected rows with a `verdict`.

    The first matching verdict applies: 'null_key'; 'null_figure'; 'conflict' for every row of a
    key whose metrics differ; 'repeat' for all but one of a key's identical rows.

    Rows are aggregated per key rather than numbered in a window, so that an unbounded number of
    duplicates is never shuffled to a single task.
    """
    selected_df = df.select(*key_columns, *metric_columns)
    is_complete = all_not_null(*key_columns, *metric_columns)
    complete_df = selected_df.filter(is_complete)
    key_stats_df = materialize(
        complete_df.groupBy(*key_columns).agg(
            *(F.min(name).alias(name) for name in metric_columns),
            all_of(F.min(name) == F.max(name) for name in metric_columns).alias(
                "agreed"
            ),
            (F.count("*") - 1).alias("repeats"),
        )
    )
    consistent_df = key_stats_df.filter("agreed").drop("agreed")
    conflicting_keys = store(key_stats_df.filter("NOT agreed").select(*key_columns))
    null_reason = F.when(all_not_null(*key_columns), "null_figure").otherwise(
        "null_key"
    )
    rejected_df = union_by_name(
        selected_df.filter(~is_complete).withColumn("verdict", null_reason),
        lookup_join(complete_df, conflicting_keys, key_columns, "left_semi").withColumn(
            "verdict", F.lit("conflict")
        ),
        repeat_rows(consistent_df, "repeats").withColumn("verdict", F.lit("repeat")),
    )
    return consistent_df.drop("repeats"), rejected_df


def pitching_quarantine(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Split pitching into `clean` and `quarantine` tables; return each row with its `verdict`."""
    output_dir = output_dir or make_unique_path(spark, "pitching-quarantine")
    pitching_df = read_table(spark, source, "pitching")
    clean_df, rejected_df = split_clean_rows(
        pitching_df, NATURAL_KEYS["pitching"], METRIC_COLUMNS
    )
    committed = commit_tables(spark, output_dir, clean=clean_df, quarantine=rejected_df)
    return union_by_name(
        committed["clean"].withColumn("verdict", F.lit("clean")),
        committed["quarantine"],
    )
