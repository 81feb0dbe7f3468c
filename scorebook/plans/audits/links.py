"""Cross-table audits: referential integrity, inconsistent ids and reconciliation of totals."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.expressions import all_not_null
from scorebook.functions.text import normalize_id
from scorebook.operators.grouping import union_by_name, union_with_label
from scorebook.operators.joins import lookup_join
from scorebook.plans.audits.profiles import build_shared_key_columns
from scorebook.sources.tables import (
    PLAYER_SEASON_KEY,
    PLAYER_TABLES,
    STATISTICS_TABLES,
    TEAM_SEASON_KEY,
    Source,
    read_table,
    read_tables,
)
from scorebook.workspace import materialize, store


class Link(NamedTuple):
    """A foreign key: each row of `tables` should match the parent table `partner` on `key`."""

    tables: tuple[str, ...]
    partner: str
    key: tuple[str, ...]


FOREIGN_KEYS = (
    Link(("salaries", "allstar_full"), "appearances", PLAYER_SEASON_KEY),
    Link(("hall_of_fame",), "appearances", ("playerid",)),
    Link(("pitching_post",), "pitching", (*PLAYER_SEASON_KEY, "teamid")),
    Link(("pitching",), "teams", TEAM_SEASON_KEY),
)


def unmatched_keys(
    tables: Mapping[str, DataFrame], parent_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return non-null keys missing from `parent_df`, with their `row_count` per `table_name`."""
    child_keys = union_with_label(
        "table_name", {name: df.select(*join_keys) for name, df in tables.items()}
    )
    counts = (F.count_if(F.col("table_name") == name).alias(name) for name in tables)
    return (
        union_by_name(child_keys, parent_df.select(*join_keys))
        .filter(all_not_null(*join_keys))
        .groupBy(*join_keys)
        .agg(F.bool_or(F.isnull("table_name")).alias("has_partner"), *counts)
        .filter(~F.col("has_partner"))
        .unpivot(list(join_keys), list(tables), "table_name", "row_count")
        .filter(F.col("row_count") > 0)
    )


def unmatched_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List orphaned foreign keys, whose rows an inner join would silently drop.

    `FOREIGN_KEYS` defines the relationships to check. Key columns a relationship does not use are
    null.
    """
    tables = read_tables(spark, source, STATISTICS_TABLES)

    def audit_foreign_key(foreign_key: Link) -> DataFrame:
        child_tables = {name: tables[name] for name in foreign_key.tables}
        unmatched_df = unmatched_keys(
            child_tables, tables[foreign_key.partner], foreign_key.key
        )
        return unmatched_df.select(
            "table_name", *build_shared_key_columns(foreign_key.key), "row_count"
        )

    return union_by_name(*map(audit_foreign_key, FOREIGN_KEYS))


def player_id_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Find player ids that differ only in case or padding, making one player appear as several.

    `usual_id` is the most frequent variant, which is the canonical id to map the others to.
    """
    tables = read_tables(spark, source, PLAYER_TABLES).values()
    id_counts = materialize(
        union_by_name(*(df.select("playerid") for df in tables))
        .filter(F.trim("playerid") != "")
        .groupBy("playerid")
        .agg(F.count("*").alias("row_count"))
        .withColumn("plain_id", normalize_id(F.col("playerid")))
    )
    canonical_id = F.min(F.struct(-F.col("row_count"), "playerid"))["playerid"]
    inconsistent_ids = store(
        id_counts.groupBy("plain_id")
        .agg(canonical_id.alias("usual_id"), F.count("*").alias("spellings"))
        .filter(F.col("spellings") > 1)
    )
    variants = lookup_join(id_counts, inconsistent_ids, ["plain_id"])
    return variants.select("playerid", "plain_id", "row_count", "usual_id")


def team_record_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each team's wins and losses with the totals credited to its pitchers.

    Every win or loss is credited to one pitcher, so a `status` of 'differs' indicates missing,
    duplicate or misattributed pitching rows. It is 'incomplete' if either side has a null total.
    """
    teams = read_table(spark, source, "teams").select(*TEAM_SEASON_KEY, "w", "l")
    pitching = read_table(spark, source, "pitching").select(*TEAM_SEASON_KEY, "w", "l")
    totals_match = (F.col("team_w") == F.col("pitcher_w")) & (
        F.col("team_l") == F.col("pitcher_l")
    )
    status = (
        F.when(
            ~all_not_null("team_w", "team_l", "pitcher_w", "pitcher_l"), "incomplete"
        )
        .when(totals_match, "agrees")
        .otherwise("differs")
    )
    return (
        union_by_name(
            teams.withColumnsRenamed({"w": "team_w", "l": "team_l"}), pitching
        )
        .filter(all_not_null(*TEAM_SEASON_KEY))
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            F.max("team_w").alias("team_w"),
            F.max("team_l").alias("team_l"),
            F.sum("w").alias("pitcher_w"),
            F.sum("l").alias("pitcher_l"),
        )
        .withColumn("status", status)
    )
