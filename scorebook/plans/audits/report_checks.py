"""Preflight checks for a report run: empty extracts, contract violations and join coverage."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.expressions import all_not_null, sum_if
from scorebook.operators.grouping import union_by_name
from scorebook.plans.reports.average_salaries import with_role
from scorebook.plans.reports.report import Report
from scorebook.plans.reports.run import REPORTS
from scorebook.quality.checks import count_violations, find_invalid_keys
from scorebook.quality.declarations import load_contract
from scorebook.session import run_concurrently
from scorebook.sources.extracts import APPEARANCES, SALARIES, Extract
from scorebook.sources.tables import PLAYER_SEASON_KEY, Source


def source_extract_guard(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows of the eight extracts that the reports read, and flag empty extracts."""
    report_by_extract = {
        extract: report for report in REPORTS for extract in report.extracts
    }

    def count_extract_rows(extract: Extract) -> DataFrame:
        return extract.size(spark, source).select(
            F.lit(extract.name).alias("extract_name"),
            F.lit(report_by_extract[extract].name).alias("report"),
            "source_rows",
            "extract_rows",
            (F.col("extract_rows") == 0).alias("is_empty"),
        )

    return union_by_name(
        *run_concurrently(spark, count_extract_rows, report_by_extract)
    )


def report_contract_checks(
    spark: SparkSession, source: Source, *, declarations: str | Path | None = None
) -> DataFrame:
    """Count contract violations per report and check, without failing the run or publishing."""

    def check_report(report: Report) -> DataFrame:
        contract = load_contract(report.name, declarations)
        report_df = report.with_headings(report.compute(spark, source))
        return count_violations(report_df, contract).select(
            F.lit(report.name).alias("report"),
            "check_name",
            F.col("row_count").alias("rows_checked"),
            "violations",
            (F.col("violations") == 0).alias("passed"),
        )

    return union_by_name(*run_concurrently(spark, check_report, REPORTS))


def report_blockers(
    spark: SparkSession, source: Source, *, declarations: str | Path | None = None
) -> DataFrame:
    """List the seasons, players and teams whose nulls or duplicates block publishing a report."""

    def find_blockers(report: Report) -> DataFrame:
        contract = load_contract(report.name, declarations)
        report_df = report.with_headings(report.compute(spark, source))
        return find_invalid_keys(report_df, contract).select(
            F.lit(report.name).alias("report"), "*"
        )

    return union_by_name(*run_concurrently(spark, find_blockers, REPORTS))


def salary_join_accounting(spark: SparkSession, source: Source) -> DataFrame:
    """Count, per season, the salary rows that the average-salary report drops or fans out.

    A dropped row is counted under the first matching reason: `no_partner` (no match in
    appearances), `no_role` (no match has a role) or `null_salary`. A used row counts once per
    match with a role; `pairs` is the total of these matches, and `max_pairs` the maximum per row.
    """
    salaries_df = SALARIES.read(spark, source).withColumn("is_salary", F.lit(True))
    appearances_df = with_role(APPEARANCES.read(spark, source)).filter(
        all_not_null("playerid")
    )
    player_counts_df = (
        union_by_name(salaries_df, appearances_df)
        .filter(all_not_null("yearid"))
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(
            F.count("is_salary").alias("entries"),
            F.count("salary").alias("amounts"),
            (F.count("is_salary") - F.count("salary")).alias("blanks"),
            F.count_if(F.isnull("is_salary")).alias("partners"),
            F.count("role").alias("roles"),
        )
        .filter(F.col("entries") > 0)
    )
    has_match = F.col("partners") > 0
    has_role = F.col("roles") > 0
    season_counts_df = player_counts_df.groupBy("yearid").agg(
        F.sum("entries").alias("salary_rows"),
        sum_if(~has_match, "entries").alias("no_partner"),
        sum_if(has_match & ~has_role, "entries").alias("no_role"),
        sum_if(has_role, "blanks").alias("null_salary"),
        sum_if(has_role, "amounts").alias("used_rows"),
        F.sum(F.col("amounts") * F.col("roles")).alias("pairs"),
        F.max(F.when(F.col("amounts") > 0, F.col("roles"))).alias("max_pairs"),
    )
    return season_counts_df.fillna(0)
