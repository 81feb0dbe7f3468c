"""Skew-aware joins between a large table and a lookup table with one row per key.

A lookup measured to be small is broadcast, which avoids shuffling the large side. Otherwise both
sides are shuffled: rows with a skewed key are spread over several salts, and the matching lookup
row is replicated for each salt. Inner, left, left semi and left anti joins are supported.
"""

import math
from collections.abc import Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.workspace import StoredTable, store

# Skew is detected by counting rows per hash bucket, which bounds both each task's shuffle output
# and the size of the broadcast statistics.
HASH_BUCKETS = 65_536

# A bucket is skewed if it exceeds both this row count and this multiple of the mean.
HEAVY_ROWS = 10_000
SKEW_FACTOR = 4

# Split skewed buckets finely, since a few large splits would hash unevenly across partitions.
MIN_ROWS_PER_SALT = 500

# Spark sizes tasks by compressed bytes, but a narrow row takes many times that space in a hash
# table or sort. When keys are nearly unique, size tasks by row count instead.
ROWS_PER_TASK = 500_000


class KeyStats:
    """Row count and key skew statistics for `rows`, computed once on first use."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._rows = rows
        self.keys = list(keys)

    @property
    def tasks(self) -> int:
        """The task count needed to use every core and cap tasks at about `ROWS_PER_TASK` rows."""
        parallelism = self._rows.sparkSession.sparkContext.defaultParallelism
        return max(
            math.ceil(self._bucket_sizes.measured["total"] / ROWS_PER_TASK), parallelism
        )

    @property
    def has_heavy_keys(self) -> bool:
        return self._heavy_buckets is not None

    def with_salts(self, df: DataFrame) -> DataFrame:
        """Add `_salts`, the salt count for each row's key. It exceeds 1 only in skewed buckets."""
        if self._heavy_buckets is None:
            return df.withColumn("_salts", F.lit(1))
        return (
            df.withColumn("_bucket", self._bucket())
            .join(F.broadcast(self._heavy_buckets), "_bucket", "left")
            .fillna({"_salts": 1})
            .drop("_bucket")
        )

    def _bucket(self) -> Column:
        # Equal keys produce the same hash only if they have the same type on both sides.
        dtypes = dict(self._rows.dtypes)
        keys = (F.col(key).try_cast(dtypes[key]) for key in self.keys)
        return F.pmod(F.xxhash64(*keys), F.lit(HASH_BUCKETS))

    @cached_property
    def _bucket_sizes(self) -> StoredTable:
        return store(
            self._rows.groupBy(self._bucket().alias("_bucket")).count(),
            total=F.zeroifnull(F.sum("count")),
            largest=F.zeroifnull(F.max("count")),
        )

    @cached_property
    def _heavy_buckets(self) -> DataFrame | None:
        """The salt count (`_salts`) of each skewed bucket, or None if there is no skew."""
        sizes = self._bucket_sizes
        relative_threshold = SKEW_FACTOR * sizes.measured["total"] // HASH_BUCKETS
        threshold = max(relative_threshold, HEAVY_ROWS)
        if sizes.measured["largest"] <= threshold:
            return None
        salts = F.ceil(
            F.col("count") / max(relative_threshold, MIN_ROWS_PER_SALT)
        ).cast("int")
        return sizes.rows.filter(F.col("count") > threshold).select(
            "_bucket", salts.alias("_salts")
        )


class SkewAwareJoiner:
    """Joins lookup tables to `rows` or any subset of them, running skew detection at most once.

    If given, `sizes` should cover both sides and determines the skewed keys and partition count.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], sizes: KeyStats | None = None
    ):
        self._keys = list(keys)
        self._sizes = sizes or KeyStats(rows, keys)
        self._sets_tasks = sizes is not None

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        *,
        fits_broadcast: bool,
    ) -> DataFrame:
        """Broadcast `lookup` if the caller knows that it fits; otherwise use a salted join."""
        if fits_broadcast:
            return rows.join(F.broadcast(lookup), self._keys, how)
        salted = self.salt(rows)
        replicated = self.copy_per_salt(lookup)
        if self._sets_tasks:
            salted = salted.repartition(self._sizes.tasks, *self.salted_keys)
            replicated = replicated.repartition(
                self._sizes.tasks, *self.salted_keys
            ).hint("merge")
        return salted.join(replicated, self.salted_keys, how).drop("_salt")

    @property
    def salted_keys(self) -> list[str]:
        """The join keys, including the salt column only if a key is skewed."""
        return [*self._keys, "_salt"] if self._sizes.has_heavy_keys else self._keys

    def salt(self, rows: DataFrame) -> DataFrame:
        """Assign each row one of its key's salt values."""
        # Hashing the partition ID spreads out even identical rows and, unlike a random number, is
        # stable across task retries.
        row_hash = F.hash(*rows.columns, F.spark_partition_id())
        return self._with_salt(rows, F.pmod(row_hash, "_salts"))

    def copy_per_salt(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row once per salt value of its key."""
        return self._with_salt(
            lookup, F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
        )

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        if not self._sizes.has_heavy_keys:
            return df
        return self._sizes.with_salts(df).select(*df.columns, salt.alias("_salt"))


class IterativeJoin:
    """Context manager for joining the same rows to a new lookup table in each iteration.

    Unless the lookups can be broadcast, the rows are partitioned by join key once and cached, so
    each iteration shuffles only the lookup.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._rows = rows
        self._joiner = SkewAwareJoiner(rows, keys)
        self._cached: DataFrame | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        if self._cached is not None:
            self._cached.unpersist()

    @property
    def placed_rows(self) -> DataFrame:
        """The cached, partitioned rows. Grouping by key needs no shuffle unless a key is skewed."""
        return self._placed().drop("_salt")

    def join(self, lookup: DataFrame, *, fits_broadcast: bool) -> DataFrame:
        """Inner join the rows to `lookup`."""
        if fits_broadcast:
            return self._joiner.join(self._rows, lookup, fits_broadcast=True)
        replicated = self._joiner.copy_per_salt(lookup).hint("merge")
        return self._placed().join(replicated, self._joiner.salted_keys).drop("_salt")

    def _placed(self) -> DataFrame:
        if self._cached is None:
            keys = self._joiner.salted_keys
            partitioned = (
                self._joiner.salt(self._rows)
                .repartition(*keys)
                .sortWithinPartitions(*keys)
            )
            self._cached = partitioned.persist()
        return self._cached


def skew_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    fits_broadcast: bool = False,
    sizes: KeyStats | None = None,
) -> DataFrame:
    """Join `rows` to an unmaterialized lookup, salting skewed keys unless it can be broadcast.

    Pass `sizes` covering both sides to bound the number of rows that each task sorts.
    """
    return SkewAwareJoiner(rows, keys, sizes).join(
        rows, lookup, how, fits_broadcast=fits_broadcast
    )


def lookup_join(
    rows: DataFrame, lookup: StoredTable, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a stored lookup, choosing the join strategy from its measured size."""
    return skew_aware_join(rows, lookup.rows, keys, how, lookup.fits_broadcast)


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Add group-level aggregates to each row, dropping rows with a null in any key column.

    Uses a join because a window function would move each entire group into a single task.
    """
    return lookup_join(rows, store(rows.groupBy(*keys).agg(*agg_exprs)), keys)


def prefilter_by_lookup(
    rows: DataFrame, lookup: StoredTable, keys: Sequence[str]
) -> DataFrame:
    """Drop rows with no match in `lookup` if it can be broadcast; otherwise return all rows.

    Use this before an aggregation where only the keys in `lookup` are needed.
    """
    return (
        lookup_join(rows, lookup, keys, "left_semi") if lookup.fits_broadcast else rows
    )
