"""Incrementally refresh stored reports, overwriting only the seasons affected by new data.

The source is never modified, so a refresh persists the changes from all deliveries alongside its
report and reapplies earlier ones when it recomputes a season. An interrupted refresh is safe to
rerun.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.operators.changes import ChangeStateStore, ChangeSet
from scorebook.operators.grouping import union_by_name
from scorebook.plans.loads.pitching_feed import apply_changes, get_latest_stint_changes
from scorebook.plans.loads.salary_files import (
    STORED_COLUMNS,
    get_latest_delivered_salaries,
)
from scorebook.plans.reports.average_salaries import AVERAGE_SALARIES
from scorebook.plans.reports.report import Report
from scorebook.plans.reports.top_ten_pitchers import TOP_TEN_PITCHERS
from scorebook.session import call_concurrently
from scorebook.sinks.parquet_tables import SeasonTable
from scorebook.sinks.table_group import TableGroup
from scorebook.sources.tables import Source, read_table
from scorebook.workspace import materialize, make_unique_path


def get_or_create_report_table(
    spark: SparkSession, source: Source, report: Report, output_dir: str
) -> SeasonTable:
    """Return the report's table in `output_dir`, initializing it from `source` if it is new."""
    report_df = report.compute(spark, source)
    table = SeasonTable(
        spark, f"{output_dir}/{report.name}", report_df.schema, season="Year"
    )
    table.fill_once(report_df)
    return table


def merge_with_earlier_deliveries(
    batch: ChangeSet, report: Report, output_dir: str
) -> ChangeSet:
    """Merge `batch` into the report's state; return the latest change per key in its seasons."""
    state_dir = f"{output_dir}/{report.name}.deliveries"
    tables = TableGroup(batch.rows.sparkSession, state_dir, winners=F.col("yearid"))
    return ChangeStateStore(tables, "winners").remember(batch)


def refresh_seasons(
    table: SeasonTable,
    report: Report,
    inputs: Mapping[str, DataFrame],
    seasons: list[int],
) -> None:
    """Recompute a report for `seasons` from current `inputs` and overwrite only those seasons."""
    filtered_inputs = {
        name: df.filter(F.col("yearid").isin(seasons)) for name, df in inputs.items()
    }
    refreshed_df = report.transform(
        *(
            extract.take_from(filtered_inputs[extract.table])
            for extract in report.extracts
        )
    )
    table.replace(refreshed_df, set(seasons).intersection(table.seasons()))


def top_ten_refresh_changes(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored top ten from the change feed, and report who entered, left or stayed.

    `old_era` and `new_era` are the mean regular-season ERA before and after the refresh.
    """
    output_dir = output_dir or make_unique_path(spark, "refresh")
    feed_df = read_table(spark, source, "pitching_feed")
    table, changes = call_concurrently(
        spark,
        lambda: get_or_create_report_table(spark, source, TOP_TEN_PITCHERS, output_dir),
        lambda: merge_with_earlier_deliveries(
            get_latest_stint_changes(feed_df), TOP_TEN_PITCHERS, output_dir
        ),
    )
    previous_df = materialize(_read_selected_players(table, "old_era"))
    inputs = {
        "pitching": apply_changes(read_table(spark, source, "pitching"), changes),
        "pitching_post": read_table(spark, source, "pitching_post"),
    }
    refresh_seasons(table, TOP_TEN_PITCHERS, inputs, changes.seasons)

    old_era = F.max("old_era")
    new_era = F.max("new_era")
    has_entered = old_era.isNull()
    has_left = new_era.isNull()
    movement = F.when(has_entered, "entered").when(has_left, "left").otherwise("stayed")
    return (
        union_by_name(previous_df, _read_selected_players(table, "new_era"))
        .groupBy("yearid", "playerid")
        .agg(
            movement.alias("movement"),
            old_era.alias("old_era"),
            new_era.alias("new_era"),
        )
    )


def _read_selected_players(table: SeasonTable, era_alias: str) -> DataFrame:
    selected_df = table.read().select("Year", "Player", "Regular_Season_ERA")
    return selected_df.toDF("yearid", "playerid", era_alias)


def average_salaries_refresh(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored average salaries from delivered files, and flag `refreshed` seasons."""
    output_dir = output_dir or make_unique_path(spark, "refresh")
    files_df = read_table(spark, source, "salary_files")
    table, changes = call_concurrently(
        spark,
        lambda: get_or_create_report_table(spark, source, AVERAGE_SALARIES, output_dir),
        lambda: merge_with_earlier_deliveries(
            get_latest_delivered_salaries(files_df), AVERAGE_SALARIES, output_dir
        ),
    )
    salaries_df = read_table(spark, source, "salaries").select(*STORED_COLUMNS)
    inputs = {
        "salaries": union_by_name(changes.untouched(salaries_df), changes.rows),
        "appearances": read_table(spark, source, "appearances"),
    }
    refresh_seasons(table, AVERAGE_SALARIES, inputs, changes.seasons)
    return table.read().withColumn("refreshed", F.col("Year").isin(changes.seasons))
