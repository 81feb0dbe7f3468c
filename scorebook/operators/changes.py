"""Compare a batch of keyed changes against a potentially much larger stored table."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.operators.grouping import latest_per_key, union_by_name
from scorebook.operators.joins import lookup_join, prefilter_by_lookup
from scorebook.sinks.table_group import PartitionOverwrite, TableGroup
from scorebook.workspace import store


class ChangeSet:
    """Changes deduplicated to the latest per `key` by `order`. The key must include `yearid`.

    Small change sets are broadcast. Large ones shuffle only the stored rows of affected seasons.

    Changes that fail `is_valid` are excluded and collected in `refused` during the same scan,
    deduplicated by key and order. `is_valid` must never be null.
    """

    def __init__(
        self,
        changes: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        is_valid: Column | None = None,
    ):
        self.key = key
        self.order = order
        if is_valid is None:
            latest = latest_per_key(changes, key, order)
            self._table = store(latest, seasons=F.collect_set("yearid"))
            self.refused = changes.limit(0)
            return
        # Each invalid change gets its own group, so it can neither supersede nor be superseded.
        flagged = changes.withColumn("_refused", F.when(~is_valid, F.struct(*order)))
        latest = latest_per_key(flagged, [*key, "_refused"], order).drop("_refused")
        table = store(latest, seasons=F.collect_set(F.when(is_valid, F.col("yearid"))))
        self._table = replace(table, rows=table.rows.filter(is_valid))
        self.refused = table.rows.filter(~is_valid).select(changes.columns)

    @property
    def rows(self) -> DataFrame:
        """The latest valid change for each key."""
        return self._table.rows

    @property
    def seasons(self) -> list[int]:
        """The seasons affected by the changes."""
        return sorted(self._table.measured["seasons"])

    def untouched(self, stored: DataFrame, *, other_seasons: bool = True) -> DataFrame:
        """Return exactly the stored rows with no matching change. Keys with a null never match.

        With `other_seasons`, rows from unaffected seasons skip the shuffle at the cost of a second
        scan. Disable it if `stored` has no such rows.
        """
        if self._table.fits_broadcast or not other_seasons:
            return lookup_join(stored, self._table, self.key, "left_anti")
        unaffected = stored.filter(~self._in_seasons() | F.isnull("yearid"))
        affected = stored.filter(self._in_seasons())
        return lookup_join(affected, self._table, self.key, "left_anti").unionByName(
            unaffected
        )

    def candidates(self, stored: DataFrame) -> DataFrame:
        """Return a superset of the stored rows with a matching change, without shuffling."""
        return prefilter_by_lookup(
            stored.filter(self._in_seasons()), self._table, self.key
        )

    def _in_seasons(self) -> Column:
        return F.col("yearid").isin(self.seasons)


@dataclass(frozen=True)
class ChangeStateStore:
    """Tracks the latest change per key in the season-partitioned table `name` of `tables`.

    This allows batches to be split, replayed or delivered out of order.
    """

    tables: TableGroup
    name: str

    def news(self, batch: ChangeSet) -> ChangeSet:
        """Return the changes in `batch` that are newer than the stored state for their key."""
        if not self.tables.has(self.name):
            return batch
        existing = batch.candidates(self.tables.read(self.name, batch.seasons))
        combined = union_by_name(existing.withColumn("_known", F.lit(True)), batch.rows)
        latest = latest_per_key(combined, batch.key, [*batch.order, "_known"])
        new_changes = latest.filter(F.isnull("_known")).drop("_known")
        return ChangeSet(new_changes, batch.key, batch.order)

    def updated(self, changes: ChangeSet) -> PartitionOverwrite:
        """Build the partition overwrite that upserts `changes` into the affected seasons."""
        if not self.tables.has(self.name):
            return PartitionOverwrite(changes.rows, changes.seasons)
        unchanged = changes.untouched(
            self.tables.read(self.name, changes.seasons), other_seasons=False
        )
        return PartitionOverwrite(changes.rows.unionByName(unchanged), changes.seasons)

    def remember(self, batch: ChangeSet) -> ChangeSet:
        """Merge and commit `batch`, returning the latest change for every key in its seasons."""
        rows, seasons = self.tables.with_stored(self.name, batch.rows)
        latest = ChangeSet(rows, batch.key, batch.order) if seasons else batch
        self.tables.commit({self.name: PartitionOverwrite(latest.rows)})
        return latest
