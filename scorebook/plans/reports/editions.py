"""Merge deliveries, publish a new edition of the reports and diff it against the previous one."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.filesystem import FileSystem
from scorebook.operators.grouping import union_by_name
from scorebook.plans.loads.pitching_feed import pitching_feed_merge
from scorebook.plans.loads.salary_files import salary_files_upsert
from scorebook.plans.reports.average_salaries import AVERAGE_SALARIES
from scorebook.plans.reports.first_last_place import FIRST_LAST_PLACE
from scorebook.plans.reports.report import Outcome, Report
from scorebook.plans.reports.run import REPORTS, read_report_metrics, run_reports
from scorebook.plans.reports.top_ten_pitchers import TOP_TEN_PITCHERS
from scorebook.session import call_concurrently
from scorebook.sinks.destinations import Folder
from scorebook.sinks.parquet_tables import VersionedTable
from scorebook.sinks.table_group import PartitionValues, TableGroup
from scorebook.sources.tables import Overlay, Source
from scorebook.workspace import materialize, make_unique_path

# Differences within this tolerance, relative to the larger magnitude, count as rounding error.
FLOAT_TOLERANCE = 1e-9

# Reports whose rows for a `Year` depend only on that season's input.
SEASONAL_REPORTS = (AVERAGE_SALARIES, TOP_TEN_PITCHERS, FIRST_LAST_PLACE)


@dataclass(frozen=True)
class Edition:
    """The outcome of each report and the metric changes (`movements`) since the last edition."""

    outcomes: list[Outcome]
    movements: DataFrame


def publish_edition(
    spark: SparkSession, source: Source, output_dir: str, reports_dir: str | None = None
) -> Edition:
    """Merge the delivered salary files and pitching changes, then republish the reports.

    Reports are written to `reports_dir`, by default `<output_dir>/reports`. If it has no reports,
    an initial edition is published from the unmodified source, and its rows are reused where
    possible for seasons without a delivery. If a report fails validation, it and all subsequent
    reports keep their previous files.

    Under `output_dir`, `salary_merge` and `pitching_merge` persist the merged and quarantine tables
    across runs, and `movements` gets one version per edition.
    """
    folder = Folder(reports_dir or f"{output_dir}/reports")
    salary_dir = f"{output_dir}/salary_merge"
    pitching_dir = f"{output_dir}/pitching_merge"
    merge_dirs = {"salaries": salary_dir, "pitching": pitching_dir}
    groups = {table: TableGroup(spark, path) for table, path in merge_dirs.items()}
    # A table written by a previous run may differ from the source in any season.
    is_initial_load = not any(group.has(table) for table, group in groups.items())
    (previous_metrics, initial_outcomes), *_ = call_concurrently(
        spark,
        lambda: _snapshot_previous_metrics(spark, source, folder),
        lambda: salary_files_upsert(spark, source, salary_dir),
        lambda: pitching_feed_merge(spark, source, pitching_dir),
    )
    reports = REPORTS
    if initial_outcomes and is_initial_load:
        changed_partitions = {
            table: group.changed_parts(table) for table, group in groups.items()
        }
        reports = [
            _make_incremental_report(report, outcome, changed_partitions)
            for report, outcome in zip(REPORTS, initial_outcomes)
        ]
    merged_paths = {table: f"{path}/{table}" for table, path in merge_dirs.items()}
    outcomes = run_reports(spark, Overlay(source, merged_paths), folder, reports)

    current_metrics = read_report_metrics(
        spark, folder, _list_published_reports(spark, folder)
    )
    is_republished = F.col("report").isin(
        [outcome.report for outcome in outcomes if outcome.published]
    )
    metrics_diff = figure_movements(previous_metrics, current_metrics).withColumn(
        "republished", is_republished
    )
    return Edition(
        outcomes, VersionedTable(spark, f"{output_dir}/movements").commit(metrics_diff)
    )


def deliveries_to_reports_run(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Ingest all deliveries, republish the reports and return the change in each metric."""
    return publish_edition(
        spark, source, output_dir or make_unique_path(spark, "edition")
    ).movements


def figure_movements(
    previous_metrics: DataFrame, current_metrics: DataFrame
) -> DataFrame:
    """Classify each metric in either edition as 'added', 'removed', 'restated' or 'same'."""
    old = F.col("old_amount")
    new = F.col("new_amount")
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(
            F.abs(new - old) > FLOAT_TOLERANCE * F.greatest(F.abs(old), F.abs(new)),
            "restated",
        )
        .otherwise("same")
    )
    combined = union_by_name(
        previous_metrics.withColumnRenamed("amount", "old_amount"),
        current_metrics.withColumnRenamed("amount", "new_amount"),
    )
    return (
        combined.groupBy("report", "row_key", "measure")
        .agg(F.max(old).alias("old_amount"), F.max(new).alias("new_amount"))
        .withColumn("movement", change_type)
    )


def _snapshot_previous_metrics(
    spark: SparkSession, source: Source, folder: Folder
) -> tuple[DataFrame, list[Outcome]]:
    """Return the published metrics, and the initial edition's outcomes if one had to be published.

    The metrics are materialized because their files are about to be overwritten.
    """
    outcomes = (
        []
        if _list_published_reports(spark, folder)
        else run_reports(spark, source, folder)
    )
    return (
        materialize(
            read_report_metrics(spark, folder, _list_published_reports(spark, folder))
        ),
        outcomes,
    )


def _make_incremental_report(
    report: Report, previous: Outcome, changed_partitions: Mapping[str, PartitionValues]
) -> Report:
    """Adapt `report`, where possible, to reuse `previous` rows for seasons with unchanged input."""
    if report not in SEASONAL_REPORTS or previous.rows is None:
        return report
    changed_seasons = {
        season
        for extract in report.extracts
        for season in changed_partitions.get(extract.table, ())
    }

    def transform(*inputs: DataFrame) -> DataFrame:
        if not changed_seasons:
            return previous.rows
        recomputed = report.transform(
            *(df.filter(F.col("yearid").isin(changed_seasons)) for df in inputs)
        )
        unchanged = previous.rows.filter(
            ~F.col("Year").isin(changed_seasons) | F.isnull("Year")
        )
        return union_by_name(recomputed, unchanged)

    return replace(report, transform=transform)


def _list_published_reports(spark: SparkSession, folder: Folder) -> list[str]:
    existing_names = FileSystem(spark, folder.location).names(folder.location)
    return [report.name for report in REPORTS if report.name in existing_names]
