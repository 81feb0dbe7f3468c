"""Clean the issues that the audits find in the source tables, accounting for every row.

Player ids are normalized to their canonical spelling. Each row then gets the first matching status
as its `verdict`:

- `null_key`: a column of its table's natural key is null.
- `unidentified`: its player id is a placeholder.
- `copy`: it is an exact duplicate of a kept row.
- `kept`: any other row, even if its key also occurs with different values.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorebook.functions.baseball import has_valid_player_id
from scorebook.functions.expressions import sum_columns, all_not_null
from scorebook.operators.copies import repeat_rows
from scorebook.operators.grouping import union_by_name, union_with_label
from scorebook.operators.joins import lookup_join
from scorebook.plans.audits.links import player_id_variants
from scorebook.session import run_concurrently
from scorebook.sinks.table_group import TableGroup
from scorebook.sources.database import fetching
from scorebook.sources.tables import (
    NATURAL_KEYS,
    PLAYER_TABLES,
    STATISTICS_TABLES,
    Source,
    conform_to_schema,
    read_tables,
)
from scorebook.workspace import StoredTable, materialize, make_unique_path, store

NULL_KEY = "null_key"
UNIDENTIFIED = "unidentified"
DUPLICATE = "copy"
KEPT = "kept"
ROW_STATUSES = (NULL_KEY, UNIDENTIFIED, DUPLICATE, KEPT)


class ClassifiedRows(NamedTuple):
    """A table's deduplicated rows, each with its count and the `verdict` of its first occurrence.

    `sound` rows occur once, are kept, and have no player id variants. All others are `doubtful`.
    """

    sound: DataFrame
    doubtful: DataFrame


def clean_source_tables(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Normalize player ids, quarantine duplicate and unidentifiable rows, and reconcile counts.

    The kept rows of the seven tables are written to `output_dir`, which any job can then use as a
    source. `quarantine` holds all other rows with their original values, `table_name` and
    `verdict`, and `respellings` lists the replaced ids. A run replaces all nine tables atomically.

    Returns, per table and season, the counts of written rows by status, of rows whose id was
    replaced, and of remaining players.
    """
    tables = read_tables(spark, source, STATISTICS_TABLES)
    with fetching(f"the player ids of {', '.join(PLAYER_TABLES)}"):
        id_variants = store(
            player_id_variants(spark, tables).select("playerid", "usual_id")
        )

    def classify_table(table: str) -> ClassifiedRows:
        with fetching(f"the table {table}"):
            if table in PLAYER_TABLES:
                return _classify_player_rows(tables[table], table, id_variants)
            classified_df = _deduplicate_with_counts(tables[table]).withColumn(
                "verdict", _null_key_status(table).otherwise(KEPT)
            )
            return ClassifiedRows(
                classified_df.filter(_all_copies_kept()),
                classified_df.filter(~_all_copies_kept()),
            )

    classified_tables = dict(
        zip(tables, run_concurrently(spark, classify_table, tables))
    )
    # Quarantine and reconciliation need only the flagged rows, so avoid scanning the clean ones.
    flagged_df = materialize(
        union_with_label(
            "table_name",
            {name: rows.doubtful for name, rows in classified_tables.items()},
        )
    )

    def build_clean_table(table: str) -> DataFrame:
        dfs = classified_tables[table].sound, flagged_df.filter(
            F.col("table_name") == table
        )
        return union_by_name(
            *(_select_kept_rows(df, tables[table].schema) for df in dfs)
        )

    clean_tables = {f"{name}.parquet": build_clean_table(name) for name in tables}
    id_mapping_df = id_variants.rows.filter(F.col("playerid") != F.col("usual_id"))

    output = TableGroup(spark, output_dir or make_unique_path(spark, "clean"))
    output.replace_undivided(
        {
            **clean_tables,
            "quarantine": _select_quarantined_rows(flagged_df),
            "respellings": id_mapping_df,
        }
    )
    return _reconcile_row_counts(output, flagged_df)


def _deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows and add `_count`. Partial aggregation collapses duplicates pre-shuffle."""
    return materialize(df.groupBy(*df.columns).agg(F.count("*").alias("_count")))


def _null_key_status(table: str) -> Column:
    return F.when(~all_not_null(*NATURAL_KEYS[table]), NULL_KEY)


def _all_copies_kept() -> Column:
    """Return whether a row is kept and has no duplicates to quarantine. Never null."""
    return (F.col("verdict") == KEPT) & (F.col("_count") == 1)


def _classify_player_rows(
    df: DataFrame, table: str, id_variants: StoredTable
) -> ClassifiedRows:
    """Deduplicate rows, normalize ids, and add `_source_id` and the first occurrence's `verdict`."""
    deduplicated_df = _deduplicate_with_counts(
        lookup_join(df, id_variants, ["playerid"], "left")
    ).withColumns(
        {
            "_source_id": F.col("playerid"),
            "playerid": F.coalesce("usual_id", "playerid"),
        }
    )
    status = _null_key_status(table).when(~has_valid_player_id(), UNIDENTIFIED)
    classified_df = deduplicated_df.withColumn("verdict", status.otherwise(KEPT))
    is_clean = _all_copies_kept() & F.isnull("usual_id")
    # Normalization only creates duplicates for players with id variants, at most one per variant.
    canonical_first = F.col("_source_id") != F.col("playerid"), "_source_id"
    variant_rank = F.row_number().over(
        Window.partitionBy(*df.columns).orderBy(*canonical_first)
    )
    final_status = (
        status.when(variant_rank > 1, DUPLICATE).otherwise(KEPT).alias("verdict")
    )
    flagged_df = classified_df.filter(~is_clean).select(
        *df.columns, "_source_id", "_count", final_status
    )
    return ClassifiedRows(classified_df.filter(is_clean), flagged_df)


def _select_kept_rows(classified_df: DataFrame, schema: StructType) -> DataFrame:
    return conform_to_schema(classified_df.filter(F.col("verdict") == KEPT), schema)


def _select_quarantined_rows(classified_df: DataFrame) -> DataFrame:
    """Return every rejected source row with its original player id."""
    is_first_kept = F.col("verdict") == KEPT
    count = F.col("_count")
    rejected_df = classified_df.withColumns(
        {
            "playerid": F.col("_source_id"),
            "_count": count - is_first_kept.cast("int"),
            "verdict": F.when(is_first_kept, DUPLICATE).otherwise(F.col("verdict")),
        }
    ).drop("_source_id")
    # `repeat_rows` requires a shuffle, so bypass it for rows with a count of 1.
    single_rows_df = rejected_df.filter(count == 1).drop("_count")
    return union_by_name(
        single_rows_df, repeat_rows(rejected_df.filter(count > 1), "_count")
    )


def _reconcile_row_counts(output: TableGroup, classified_df: DataFrame) -> DataFrame:
    group_columns = ("table_name", "yearid")
    tables = {table: output.read(f"{table}.parquet") for table in STATISTICS_TABLES}
    kept_df = union_with_label("table_name", tables).withColumn("verdict", F.lit(KEPT))
    combined_df = union_by_name(
        kept_df.select(*group_columns, "verdict", "playerid"),
        output.read("quarantine").select(*group_columns, "verdict"),
        classified_df.filter(F.col("playerid") != F.col("_source_id")).select(
            *group_columns, "_count"
        ),
    )
    counts = {
        f"{status}_rows": F.count_if(F.col("verdict") == status)
        for status in ROW_STATUSES
    }
    return combined_df.groupBy(*group_columns).agg(
        sum_columns(counts.values()).alias("source_rows"),
        *(count.alias(name) for name, count in counts.items()),
        F.zeroifnull(F.sum("_count")).alias("respelled_rows"),
        F.count_distinct("playerid").alias("players"),
    )
