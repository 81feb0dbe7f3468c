"""Replay stored tables through a streaming job to backfill its output or to test it."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.errors import ConfigurationError
from scorebook.filesystem import FileSystem
from scorebook.session import run_concurrently
from scorebook.sources.tables import Source, conform_to_schema, read_table
from scorebook.streaming.job import StreamingJob
from scorebook.workspace import make_unique_path

DEFAULT_NUM_DELIVERIES = 3


def replay(
    job_factory: Callable[[SparkSession, str, str], StreamingJob],
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    num_deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Create a job, stream all rows of its input tables through it and return its result.

    Rows are split randomly across several deliveries. The job is started and stopped once per
    delivery, as a scheduler would run it, so every run after the first resumes from a checkpoint.
    """
    output_dir = output_dir or make_unique_path(spark, "stream")
    if FileSystem(spark, output_dir).names(output_dir):
        raise ConfigurationError(
            f"{output_dir} is in use; a replay would count its rows twice"
        )
    job = job_factory(spark, f"{output_dir}/inbox", output_dir)
    fs = FileSystem(spark, job.inbox)

    with fs.temporary_folder(f"{job.inbox}/_undelivered-") as staging_dir:

        def stage_table(table: str) -> None:
            df = conform_to_schema(
                read_table(spark, source, table), job.input_schema(table)
            )
            _write_random_splits(df, f"{staging_dir}/{table}", num_deliveries, fs)

        run_concurrently(spark, stage_table, job.inputs)
        for index in range(num_deliveries):
            for table in job.inputs:
                fs.move(
                    f"{staging_dir}/{table}/delivery={index}",
                    f"{job.inbox}/{table}/{index}",
                )
            job.run()
    return job.result()


def _write_random_splits(
    df: DataFrame, path: str, num_deliveries: int, fs: FileSystem
) -> None:
    """Split rows randomly and write one partition directory per delivery, even if it is empty."""
    split_df = df.withColumn("delivery", (F.rand(0) * num_deliveries).cast("int"))
    split_df.write.partitionBy("delivery").parquet(path)
    for index in range(num_deliveries):
        if not fs.exists(f"{path}/delivery={index}"):
            df.limit(0).write.parquet(f"{path}/delivery={index}")
