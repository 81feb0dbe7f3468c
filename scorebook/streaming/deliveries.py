"""Streaming data quality checks for the change feed and ingestion of salary files."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from scorebook.functions.expressions import all_not_null
from scorebook.operators.grouping import union_by_name
from scorebook.plans.loads.pitching_feed import STINT_KEY, UPSERT, has_known_op
from scorebook.plans.loads.salary_files import (
    accepted_lines,
    parse_delivered_files,
    build_delivery_contract,
    select_rejected_lines,
)
from scorebook.sources.tables import Source
from scorebook.streaming.job import StreamingJob
from scorebook.streaming.replay import replay
from scorebook.workspace import materialize, temporary_workspace

# A change is late if `logged_at` is more than this long after `changed_at`.
ALLOWED_DELAY = timedelta(hours=24)

# Metrics that must be non-null for the reports to use an upsert.
METRIC_COLUMNS = ("era", "w", "l")


def build_violation_conditions() -> dict[str, Column]:
    """Return violation conditions keyed by count column name. A change may match several."""
    return {
        "null_keys": ~all_not_null(*STINT_KEY),
        "bad_ops": ~has_known_op(),
        "null_figures": (F.col("op") == UPSERT) & ~all_not_null(*METRIC_COLUMNS),
        "late_changes": F.col("logged_at") - F.col("changed_at") > F.lit(ALLOWED_DELAY),
    }


class FeedDailyChecks(StreamingJob):
    """Maintains the `daily_checks` table, with one row per change date.

    `deliveries` counts every row; the other counts are deduplicated by change ID. A single state
    store holds every change ID seen, since a change can be redelivered at any time, plus each day's
    delivery count under a null ID. Each micro-batch emits only the entries it updates.
    """

    inputs = {
        "pitching_feed": (
            "change_id",
            "changed_at",
            "logged_at",
            "op",
            *STINT_KEY,
            *METRIC_COLUMNS,
        )
    }

    def writers(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        checks = build_violation_conditions()
        flagged_df = feed_df.withColumns(
            {"change_day": F.col("changed_at").cast("date"), **checks}
        )
        # In a stream, `current_timestamp` is the batch timestamp, which is stable across retries.
        updates_df = (
            flagged_df.withColumn(
                "change_id", F.explode(F.array("change_id", F.lit(None)))
            )
            .withColumn("batch_time", F.current_timestamp())
            .groupBy("change_day", "change_id")
            .agg(
                F.count("*").alias("deliveries"),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
                *(F.bool_or(name).alias(name) for name in checks),
            )
        )
        return {
            "changes": updates_df.writeStream.outputMode("update").foreachBatch(
                self._add_batch
            )
        }

    def result(self) -> DataFrame:
        return self.output_table("daily_checks").read()

    def _add_batch(self, updates_df: DataFrame, batch_id: int) -> None:
        is_new = F.col("is_new") & all_not_null("change_id")
        conditions = {
            "changes": is_new,
            **{name: is_new & F.col(name) for name in build_violation_conditions()},
        }
        # A day's running total is the maximum of its delivery counts.
        total_deliveries = F.max("deliveries").alias("deliveries")

        def merge_daily_counts(df: DataFrame) -> DataFrame:
            sums = (F.sum(name).alias(name) for name in conditions)
            return df.groupBy("change_day").agg(total_deliveries, *sums)

        counts = (
            F.count_if(condition).alias(name) for name, condition in conditions.items()
        )
        with temporary_workspace(self.spark):
            # Consume the batch even if it was already applied, or its state is not committed.
            daily_df = materialize(
                updates_df.groupBy("change_day").agg(total_deliveries, *counts)
            )
            self.output_table("daily_checks").add_batch(
                daily_df, batch_id, merge_daily_counts
            )


class SalaryFilesIngest(StreamingJob):
    """Appends the lines of each incoming file to the `accepted` and `quarantine` tables."""

    inputs = {"salary_files": ("file_id", "file_name", "csv_text")}

    def writers(self, files_df: DataFrame) -> dict[str, DataStreamWriter]:
        contract = build_delivery_contract()
        lines_df = parse_delivered_files(files_df, contract)
        return {
            "accepted": self.appender(accepted_lines(lines_df, contract), "accepted"),
            "quarantine": self.appender(select_rejected_lines(lines_df), "quarantine"),
        }

    def result(self) -> DataFrame:
        """Return accepted and quarantined line counts and max salary per file in either table."""
        lines_df = union_by_name(
            self.appended("accepted", "file_id bigint, salary double"),
            self.appended("quarantine", "file_id bigint, reason string"),
        )
        return lines_df.groupBy("file_id").agg(
            F.count("salary").alias("accepted_lines"),
            F.count("reason").alias("quarantined_lines"),
            F.max("salary").alias("top_salary"),
        )


def stream_feed_daily_checks(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Replay the change feed as a stream and count invalid, duplicate and late changes per day."""
    return replay(FeedDailyChecks, spark, source, output_dir)


def stream_salary_files_ingest(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Replay the salary files as a stream and return an ingestion summary per file."""
    return replay(SalaryFilesIngest, spark, source, output_dir)
