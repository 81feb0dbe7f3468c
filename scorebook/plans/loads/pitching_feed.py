"""Merge the pitching change data capture (CDC) feed, handling late and duplicate events."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.expressions import (
    timestamp_ntz_literal,
    all_not_null,
    to_year_month,
)
from scorebook.operators.changes import ChangeStateStore, ChangeSet
from scorebook.operators.grouping import union_by_name
from scorebook.session import call_concurrently
from scorebook.sinks.table_group import PartitionOverwrite, TableGroup
from scorebook.sources.extracts import build_full_extract
from scorebook.sources.tables import (
    NATURAL_KEYS,
    Source,
    conform_to_schema,
    get_declared_schema,
)
from scorebook.workspace import make_unique_path

STINT_KEY = NATURAL_KEYS["pitching"]

UPSERT = "U"
DELETE = "D"

# Order changes by event time, never by arrival time.
CHANGE_ORDER = ("changed_at", "change_id")


def has_known_op() -> Column:
    """Return whether a change is an upsert or a delete. Never null."""
    return all_not_null("op") & F.col("op").isin(UPSERT, DELETE)


def is_valid() -> Column:
    """Return whether a change has a known operation and a complete key. Never null."""
    return has_known_op() & all_not_null(*STINT_KEY)


def get_latest_stint_changes(
    feed_df: DataFrame, *, keep_refused: bool = False
) -> ChangeSet:
    """Return the latest valid change per stint, optionally keeping invalid ones in `refused`."""
    if keep_refused:
        return ChangeSet(feed_df, STINT_KEY, CHANGE_ORDER, is_valid())
    return ChangeSet(feed_df.filter(is_valid()), STINT_KEY, CHANGE_ORDER)


def find_invalid_changes(feed_df: DataFrame) -> DataFrame:
    """Return the invalid feed rows with their rejection `reason`."""
    reason = F.when(has_known_op(), "null_key").otherwise("bad_op")
    return feed_df.filter(~is_valid()).withColumn("reason", reason)


def apply_changes(
    pitching_df: DataFrame, changes: ChangeSet, *, other_seasons: bool = True
) -> DataFrame:
    """Apply changes: a delete removes a stint's rows, and an upsert replaces them with one row.

    `change_id` identifies the change that produced a row, and is null for unchanged rows.
    See `ChangeSet.untouched` for `other_seasons`.
    """
    columns = [
        *(name for name in pitching_df.columns if name != "change_id"),
        "change_id",
    ]
    upserts_df = changes.rows.filter(F.col("op") == UPSERT)
    return union_by_name(
        changes.untouched(pitching_df, other_seasons=other_seasons), upserts_df
    ).select(columns)


class MergedPitching:
    """The pitching table in `output_dir`, with all changes received so far applied.

    `pitching` is initialized from the source table, which is never read again. `deciding_changes`
    tracks each stint's latest change, so the feed can arrive in full or in batches: a late change
    never overwrites a newer one. `quarantine` stores each invalid change once. All three tables
    are updated atomically, and only for the seasons in which a batch has new changes.
    """

    def __init__(self, spark: SparkSession, source: Source, output_dir: str):
        season = F.col("yearid")
        month = to_year_month("changed_at")
        self._spark = spark
        self._source = source
        self._schema = get_declared_schema("pitching").add("change_id", "long")
        self._tables = TableGroup(
            spark,
            output_dir,
            pitching=season,
            deciding_changes=season,
            quarantine=month,
        )

    def read(self) -> DataFrame:
        """Return the current rows, each with the `change_id` that produced it."""
        self._copy_source_once()
        return self._tables.read("pitching")

    def merge(self, feed_df: DataFrame) -> None:
        """Merge one batch atomically. An interrupted merge has no effect and is safe to retry."""
        tables = self._tables
        state_store = ChangeStateStore(tables, "deciding_changes")
        batch, _ = call_concurrently(
            self._spark,
            lambda: get_latest_stint_changes(feed_df, keep_refused=True),
            self._copy_source_once,
        )
        changes = state_store.news(batch)
        existing_df = tables.read("pitching", changes.seasons)
        merged_df = apply_changes(existing_df, changes, other_seasons=False)
        invalid_df, months = tables.with_stored(
            "quarantine", find_invalid_changes(batch.refused)
        )
        tables.commit(
            {
                "pitching": PartitionOverwrite(
                    conform_to_schema(merged_df, self._schema), changes.seasons
                ),
                "deciding_changes": state_store.updated(changes),
                "quarantine": PartitionOverwrite(
                    invalid_df.dropDuplicates(["change_id"]), months
                ),
            }
        )

    def _copy_source_once(self) -> None:
        if not self._tables.has("pitching"):
            with build_full_extract("pitching").reading(
                self._spark, self._source
            ) as pitching_df:
                initial_df = conform_to_schema(
                    pitching_df.withColumn("change_id", F.lit(None)), self._schema
                )
                self._tables.fill_once("pitching", initial_df)


def pitching_feed_merge(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed's updates, inserts and deletes into the stored pitching table.

    Returns the full merged table. See `MergedPitching` for the contents of `output_dir`.
    """
    target = MergedPitching(
        spark, source, output_dir or make_unique_path(spark, "feed-merge")
    )
    with build_full_extract("pitching_feed").reading(spark, source) as feed_df:
        target.merge(feed_df)
    return target.read()


def split_feed_by_arrival(
    feed_df: DataFrame, boundaries: Sequence[datetime]
) -> list[DataFrame]:
    """Split the full feed into batches by `logged_at`. Rows on a boundary go to the later batch."""
    before_boundaries = [
        F.col("logged_at") < timestamp_ntz_literal(boundary)
        for boundary in sorted(boundaries)
    ]
    intervals = zip(
        [F.lit(False), *before_boundaries], [*before_boundaries, F.lit(True)]
    )
    return [
        feed_df.filter(~before_start & before_end)
        for before_start, before_end in intervals
    ]


def merge_feed_parts(
    spark: SparkSession,
    source: Source,
    batches: Iterable[DataFrame],
    output_dir: str | None = None,
) -> DataFrame:
    """Merge a backlog with one commit per batch, so a failure loses at most one batch of work.

    The result matches a single full merge, however `batches` are split, ordered or duplicated.
    """
    target = MergedPitching(
        spark, source, output_dir or make_unique_path(spark, "feed-merge")
    )
    for batch_df in batches:
        target.merge(batch_df)
    return target.read()
