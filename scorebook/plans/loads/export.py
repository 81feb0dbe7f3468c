"""Export a table as lossless CSV, or a player sample that preserves referential integrity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.errors import WriteError
from scorebook.filesystem import FileSystem
from scorebook.functions.expressions import all_not_null
from scorebook.operators.grouping import union_with_label
from scorebook.session import run_concurrently
from scorebook.sinks.csv_files import read_csv, write_csv_folder
from scorebook.sinks.failures import writing_to
from scorebook.sources.tables import (
    PLAYER_TABLES,
    Source,
    conform_to_schema,
    get_declared_schema,
    read_table,
)
from scorebook.workspace import make_unique_path

# Number of hash buckets for player ids. A sample takes the lowest-numbered buckets.
SAMPLE_BUCKETS = 2**32


def export_table(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    table: str = "hall_of_fame",
) -> DataFrame:
    """Export a table to a CSV directory, overwriting any previous export, and read it back."""
    path = f"{output_dir or make_unique_path(spark, 'export')}/{table}"
    df = read_table(spark, source, table)
    schema = get_declared_schema(table)
    write_csv_folder(conform_to_schema(df, schema), path)
    return read_csv(spark, path, schema)


def sample_players(df: DataFrame, share: float, seed: int) -> DataFrame:
    """Return all rows for about `share` of the players, chosen deterministically by id and seed."""
    bucket = F.pmod(
        F.xxhash64(F.lit(seed).cast("bigint"), "playerid"), F.lit(SAMPLE_BUCKETS)
    )
    return df.filter(all_not_null("playerid") & (bucket < share * SAMPLE_BUCKETS))


def player_sample_extract(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    share: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Write all rows for a deterministic sample of players, and return row counts per player.

    Tables already in `output_dir` for this share and seed are skipped, so an interrupted run can
    resume. Any other table at a target path raises `WriteError`. Jobs can use the directory as a
    source.
    """
    output_dir = output_dir or make_unique_path(spark, "sample")

    def write_sample(table: str) -> DataFrame:
        sample_df = sample_players(read_table(spark, source, table), share, seed)
        path = f"{output_dir}/{table}.parquet"
        fs = FileSystem(spark, path)
        marker = f"_SAMPLED-{share}-{seed}"
        if not fs.exists(f"{path}/{marker}"):
            if fs.exists(path):
                raise WriteError(f"Cannot write {path}: it holds another table")
            with writing_to(path), fs.temporary_folder(
                f"{output_dir}/_draft-"
            ) as staging_dir:
                sample_df.write.parquet(f"{staging_dir}/rows")
                fs.write_text(f"{staging_dir}/rows/{marker}", "")
                fs.move(f"{staging_dir}/rows", path)
        return spark.read.parquet(path).select("playerid")

    samples = dict(
        zip(PLAYER_TABLES, run_concurrently(spark, write_sample, PLAYER_TABLES))
    )
    counts = (
        F.count_if(F.col("table_name") == name).alias(f"{name}_rows")
        for name in samples
    )
    return union_with_label("table_name", samples).groupBy("playerid").agg(*counts)
