"""Running average ERA per season, computed from new pitching rows or from the change feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from scorebook.operators.changes import ChangeStateStore
from scorebook.plans.loads.pitching_feed import (
    CHANGE_ORDER,
    STINT_KEY,
    UPSERT,
    get_latest_stint_changes,
)
from scorebook.sinks.csv_files import read_csv, write_csv_file
from scorebook.sinks.table_group import PartitionOverwrite
from scorebook.sources.tables import Source
from scorebook.streaming.job import StreamingJob
from scorebook.streaming.replay import replay


class YearlyEra(StreamingJob):
    """Maintains the `YearlyEra` CSV file. The state is one sum and count per season."""

    inputs = {"pitching": ("yearid", "era")}
    file_name = "YearlyEra"

    def writers(self, pitching_df: DataFrame) -> dict[str, DataStreamWriter]:
        era_df = pitching_df.groupBy("yearid").agg(F.avg("era").alias("avg_era"))
        return {
            "seasons": era_df.writeStream.outputMode("complete").foreachBatch(
                self._publish
            )
        }

    def result(self) -> DataFrame:
        path = f"{self.output_dir}/{self.file_name}"
        return read_csv(self.spark, path, "yearid int, avg_era double")

    def _publish(self, era_df: DataFrame, _batch_id: int) -> None:
        # Without this shuffle, the single write task would also run all of the state updates.
        write_csv_file(
            era_df.repartition(1), self.output_dir, self.file_name, order=["yearid"]
        )


class CorrectedYearlyEra(StreamingJob):
    """Maintains the `CorrectedYearlyEra` CSV file as stints are upserted and deleted.

    The `stints` table holds the latest change per stint. Deletes are kept as tombstones so that an
    older change can't restore a stint. Each micro-batch re-aggregates only the seasons it changes.
    """

    inputs = {"pitching_feed": (*STINT_KEY, *CHANGE_ORDER, "op", "era")}
    file_name = "CorrectedYearlyEra"

    def divisions(self) -> dict[str, Column]:
        return {"stints": F.col("yearid"), "seasons": F.col("yearid")}

    def writers(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"seasons": feed_df.writeStream.foreachBatch(self._publish)}

    def result(self) -> DataFrame:
        path = f"{self.output_dir}/{self.file_name}"
        return read_csv(self.spark, path, "yearid int, stints bigint, avg_era double")

    def changes(self, batch_df: DataFrame) -> dict[str, PartitionOverwrite]:
        state_store = ChangeStateStore(self.divided_tables, "stints")
        overwrite = state_store.updated(
            state_store.news(get_latest_stint_changes(batch_df))
        )
        era_df = (
            overwrite.rows.filter(F.col("op") == UPSERT)
            .groupBy("yearid")
            .agg(F.count("*").alias("stints"), F.avg("era").alias("avg_era"))
        )
        return {
            "stints": overwrite,
            "seasons": PartitionOverwrite(era_df, overwrite.parts),
        }

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        self.commit_batch(batch_df, batch_id)
        era_df = self.divided_tables.read("seasons")
        write_csv_file(era_df, self.output_dir, self.file_name, order=["yearid"])


def stream_yearly_era(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Replay the pitching table as a stream and return the published average ERA per season."""
    return replay(YearlyEra, spark, source, output_dir)


def stream_corrected_yearly_era(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Replay the change feed and return the non-deleted stint count and average ERA per season."""
    return replay(CorrectedYearlyEra, spark, source, output_dir)
