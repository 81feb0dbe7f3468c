"""Run all four reports in a fixed order, stopping at the first failure."""

import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorebook.errors import EmptyExtractError
from scorebook.filesystem import FileSystem
from scorebook.functions.expressions import column_named
from scorebook.operators.grouping import union_by_name
from scorebook.plans.reports.average_salaries import AVERAGE_SALARIES
from scorebook.plans.reports.first_last_place import FIRST_LAST_PLACE
from scorebook.plans.reports.hall_of_fame_pitchers import HALL_OF_FAME_PITCHERS
from scorebook.plans.reports.report import Outcome, Report, Status
from scorebook.plans.reports.top_ten_pitchers import TOP_TEN_PITCHERS
from scorebook.quality.declarations import TableContract, load_contract
from scorebook.session import run_concurrently
from scorebook.sinks.csv_files import read_csv_as_text
from scorebook.sinks.destinations import Bucket, Destination, Folder
from scorebook.sources.tables import Source
from scorebook.workspace import make_unique_path

logger = logging.getLogger(__name__)

REPORTS = (AVERAGE_SALARIES, HALL_OF_FAME_PITCHERS, TOP_TEN_PITCHERS, FIRST_LAST_PLACE)


def run_reports(
    spark: SparkSession,
    source: Source,
    destination: Destination | str,
    reports: Sequence[Report] = REPORTS,
    contracts_path: str | Path | None = None,
) -> list[Outcome]:
    """Run `reports` in order. A failure skips the rest but does not roll back published reports."""
    outcomes: list[Outcome] = []
    for report in reports:
        if outcomes and not outcomes[-1].published:
            outcomes.append(Outcome(report.name, Status.SKIPPED))
            continue
        try:
            outcomes.append(report.run(spark, source, destination, contracts_path))
        except EmptyExtractError as error:
            logger.error("Not published: %s: %s", report.name, error)
            outcomes.append(Outcome(report.name, Status.EMPTY_SOURCE))
    return outcomes


def all_reports_run(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish the four reports as files and return the status of each.

    `data_rows` and `header` are read from the published file, and are null if there is none.
    """
    outcomes = run_reports(
        spark, source, output_dir or make_unique_path(spark, "reports")
    )
    summary_dfs = [
        _describe_file(spark, outcome.path).select(
            F.lit(run_order).alias("run_order"),
            F.lit(outcome.report).alias("report"),
            F.lit(outcome.status.value).alias("status"),
            "data_rows",
            "header",
        )
        for run_order, outcome in enumerate(outcomes, start=1)
    ]
    return union_by_name(*summary_dfs)


def rerun_reports(spark: SparkSession, source: Source, output_dir: str) -> DataFrame:
    """Publish to an existing directory, then list its files and whether each was `replaced`."""
    outcomes = run_reports(spark, source, output_dir)
    replaced = {outcome.report for outcome in outcomes if outcome.published}
    summary_dfs = [
        _describe_file(spark, f"{output_dir}/{name}").select(
            F.lit(name).alias("file_name"),
            F.lit(name in replaced).alias("replaced"),
            "data_rows",
        )
        for name in FileSystem(spark, output_dir).names(output_dir)
    ]
    if not summary_dfs:
        return _create_empty_df(
            spark, "file_name string, replaced boolean, data_rows bigint"
        )
    return union_by_name(*summary_dfs)


def reports_to_folder(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish the four reports as CSV files and read them back in long format."""
    return _publish_and_read(
        spark, source, Folder(output_dir or make_unique_path(spark, "reports"))
    )


def reports_to_bucket(
    spark: SparkSession, source: Source, bucket: Bucket | str | None = None
) -> DataFrame:
    """Publish the four reports as CSV directories and read them back in long format."""
    if bucket is None:
        bucket = make_unique_path(spark, "bucket")
        FileSystem(spark, bucket).make_folder(bucket)
    return _publish_and_read(
        spark, source, Bucket(bucket) if isinstance(bucket, str) else bucket
    )


def _publish_and_read(
    spark: SparkSession, source: Source, destination: Destination
) -> DataFrame:
    outcomes = run_reports(spark, source, destination)
    return read_report_metrics(
        spark,
        destination,
        [outcome.report for outcome in outcomes if outcome.published],
    )


def read_report_metrics(
    spark: SparkSession, destination: Destination, names: Sequence[str]
) -> DataFrame:
    """Read the published reports listed in `names`, returning one row per metric value."""

    def read_report(name: str) -> DataFrame:
        contract = load_contract(name)
        return _unpivot_report(destination.read(spark, name, contract.schema), contract)

    if not names:
        return _create_empty_df(
            spark, "report string, row_key string, measure string, amount double"
        )
    return union_by_name(*run_concurrently(spark, read_report, names))


def _create_empty_df(spark: SparkSession, schema_ddl: str) -> DataFrame:
    return spark.range(0).to(StructType.fromDDL(schema_ddl))


def _describe_file(spark: SparkSession, path: str | None) -> DataFrame:
    """Return a single row with a CSV file's record count (`data_rows`) and `header`."""
    if path is None:
        return spark.sql("SELECT bigint(NULL) AS data_rows, string(NULL) AS header")
    df = read_csv_as_text(spark, path)
    header = F.lit(",".join(df.columns))
    return df.agg(F.count("*").alias("data_rows"), header.alias("header"))


def _unpivot_report(df: DataFrame, contract: TableContract) -> DataFrame:
    """Unpivot a report to long format, with one row per record and non-key column."""
    measure_cols = [name for name in contract.columns if name not in contract.key]
    wide_df = df.select(
        F.lit(contract.name).alias("report"),
        F.concat_ws("|", *map(column_named, contract.key)).alias("row_key"),
        *(column_named(name).cast("double") for name in measure_cols),
    )
    return wide_df.unpivot(["report", "row_key"], None, "measure", "amount")
