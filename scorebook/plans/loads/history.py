"""SCD Type 2 history of the pitching table, for point-in-time queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.expressions import timestamp_ntz_literal
from scorebook.operators.grouping import latest_per_key, union_by_name
from scorebook.operators.joins import lookup_join
from scorebook.operators.ranking import with_next_value
from scorebook.plans.loads.pitching_feed import STINT_KEY, UPSERT, is_valid
from scorebook.sinks.parquet_tables import VersionedTable
from scorebook.sources.extracts import build_full_extract
from scorebook.sources.tables import Source, get_declared_schema
from scorebook.workspace import make_unique_path, store


def build_validity_periods(feed_df: DataFrame) -> DataFrame:
    """Return the effective changes, each valid from `valid_from` until the stint's next change.

    If a stint has several valid changes with the same timestamp, the highest `change_id` is used.
    """
    valid_df = (
        feed_df.filter(is_valid())
        .drop("logged_at")
        .withColumnRenamed("changed_at", "valid_from")
    )
    effective_df = latest_per_key(valid_df, [*STINT_KEY, "valid_from"], ["change_id"])
    return with_next_value(effective_df, STINT_KEY, "valid_from", "valid_to")


def build_initial_versions(pitching_df: DataFrame, periods_df: DataFrame) -> DataFrame:
    """Return source rows valid until their stint's first change. Unchanged seasons skip the join."""
    first_changes = store(
        periods_df.groupBy(*STINT_KEY).agg(F.min("valid_from").alias("valid_to")),
        seasons=F.collect_set("yearid"),
    )
    in_changed_season = F.col("yearid").isin(first_changes.measured["seasons"])
    return union_by_name(
        lookup_join(
            pitching_df.filter(in_changed_season), first_changes, STINT_KEY, "left"
        ),
        pitching_df.filter(~in_changed_season | F.isnull("yearid")),
    )


def pitching_version_history(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Store every version of every pitching row with its validity period.

    `valid_from` is inclusive, `valid_to` is exclusive, and null means unbounded. Source rows,
    including duplicates and null keys, are the initial versions and have no `change_id`. An upsert
    closes its stint's current versions and opens a new one; a delete only closes them.

    Writes and returns the `pitching_history` table. Each run rebuilds it from the full feed.
    """
    table = _get_history_table(spark, output_dir or make_unique_path(spark, "history"))
    columns = [
        *get_declared_schema("pitching").names,
        "change_id",
        "valid_from",
        "valid_to",
    ]
    with build_full_extract("pitching_feed").reading(spark, source) as feed_df:
        periods_df = build_validity_periods(feed_df)
    upserts_df = periods_df.filter(F.col("op") == UPSERT)
    with build_full_extract("pitching").reading(spark, source) as pitching_df:
        return table.commit(
            union_by_name(
                build_initial_versions(pitching_df, periods_df), upserts_df
            ).select(columns)
        )


def read_pitching_as_of(
    spark: SparkSession, history_dir: str, as_of: datetime
) -> DataFrame:
    """Read pitching with all changes made at or before `as_of`, regardless of arrival time.

    `history_dir` is the output directory of `pitching_version_history`. Like the feed's timestamps,
    `as_of` is timezone-naive.
    """
    has_started = F.isnull("valid_from") | (
        F.col("valid_from") <= timestamp_ntz_literal(as_of)
    )
    not_expired = F.isnull("valid_to") | (
        F.col("valid_to") > timestamp_ntz_literal(as_of)
    )
    history_df = _get_history_table(spark, history_dir).read()
    return history_df.filter(has_started & not_expired).drop("valid_from", "valid_to")


def _get_history_table(spark: SparkSession, history_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{history_dir}/pitching_history")
