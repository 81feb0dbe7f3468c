"""Salary audits: validation of delivered files and outlier detection for stored salaries."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.expressions import all_not_null
from scorebook.operators.grouping import union_by_name
from scorebook.operators.joins import lookup_join
from scorebook.operators.ranking import lower_median
from scorebook.plans.loads.salary_files import (
    parse_delivered_files,
    build_delivery_contract,
)
from scorebook.quality.checks import CHECKS, PASSED
from scorebook.sources.csv_text import BAD_HEADER, BAD_VALUE, EMPTY_FIELD, FIELD_COUNT
from scorebook.sources.tables import Source, read_table
from scorebook.workspace import store

# A salary is an outlier if it differs from the player's median by more than this factor.
OUTLIER_FACTOR = 20


def salary_file_checks(
    spark: SparkSession, source: Source, *, declarations: str | Path | None = None
) -> DataFrame:
    """Validate each delivered file with the same ordered checks that are used for the reports.

    A file without data lines gets the verdict 'empty'. `bad_lines` counts the data lines that
    violate the first failed check.
    """
    contract = build_delivery_contract(declarations)
    files_df = read_table(spark, source, "salary_files")
    reason = F.col("reason")
    key_counts_df = (
        parse_delivered_files(files_df, contract)
        .groupBy("file_id", *(name.lower() for name in contract.key))
        .agg(
            F.count("*").alias("lines"),
            F.count_if(reason.isin(BAD_HEADER, FIELD_COUNT)).alias("bad_columns"),
            F.count_if(reason == EMPTY_FIELD).alias("bad_nulls"),
            F.count_if(reason == BAD_VALUE).alias("bad_types"),
            (F.count("*") - 1).alias("bad_keys"),
        )
    )
    line_count = F.zeroifnull(F.sum("lines"))
    violations = {check: F.sum(f"bad_{check}") for check in CHECKS}
    failed_checks = [F.when(count > 0, check) for check, count in violations.items()]
    status = F.coalesce(F.when(line_count == 0, "empty"), *failed_checks, F.lit(PASSED))
    bad_lines = F.coalesce(
        *(F.when(count > 0, count) for count in violations.values()), F.lit(0)
    )
    return (
        union_by_name(key_counts_df, files_df.select("file_id"))
        .groupBy("file_id")
        .agg(
            line_count.alias("data_lines"),
            status.alias("verdict"),
            bad_lines.alias("bad_lines"),
        )
    )


def suspect_salaries(spark: SparkSession, source: Source) -> DataFrame:
    """List salaries that distort the averages: zero, negative, or far from the player's median.

    `usual_salary` is the exact median of the player's positive salaries. It is bounded by their
    minimum and maximum salary, so it is only computed for the few players with a wide range.
    """
    salaries_df = (
        read_table(spark, source, "salaries")
        .filter(all_not_null("playerid", "salary"))
        .select("playerid", "yearid", "teamid", "salary")
    )
    min_salary = F.min("salary")
    max_salary = F.max("salary")
    is_candidate = (min_salary <= 0) | (max_salary > OUTLIER_FACTOR * min_salary)
    candidate_players = store(
        salaries_df.groupBy("playerid")
        .agg(is_candidate.alias("is_wide"))
        .filter("is_wide")
    )
    candidates_df = store(
        lookup_join(salaries_df, candidate_players, ["playerid"], "left_semi")
    ).rows

    salary = F.col("salary")
    median_salary = F.col("usual_salary")
    medians = store(
        lower_median(candidates_df.filter(salary > 0), ["playerid"], "salary")
    )
    reason = (
        F.when(salary <= 0, "not_positive")
        .when(salary > OUTLIER_FACTOR * median_salary, "high")
        .when(OUTLIER_FACTOR * salary < median_salary, "low")
    )
    return (
        lookup_join(candidates_df, medians, ["playerid"], "left")
        .withColumnRenamed("median", "usual_salary")
        .withColumn("reason", reason)
        .filter(all_not_null("reason"))
    )
