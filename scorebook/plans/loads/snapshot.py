"""Snapshot the source tables to storage so that all jobs can run without the database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.operators.grouping import union_with_label
from scorebook.session import run_concurrently
from scorebook.sinks.parquet_tables import SeasonTable
from scorebook.sources.tables import STATISTICS_TABLES, Source, read_table
from scorebook.workspace import make_unique_path


def source_snapshot_by_season(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    season: int | None = None,
) -> DataFrame:
    """Snapshot the seven statistics tables, partitioned by season, and return stored row counts.

    The first run does a full load. Later runs add missing seasons and overwrite only `season`. By
    default they reload each table's latest source season, which is still in progress, and its
    latest stored season, which was in progress at the previous load. Rows with a null season get
    their own partition. `output_dir` can then be used as a job's source.
    """
    output_dir = output_dir or make_unique_path(spark, "snapshot")

    def snapshot_table(name: str) -> DataFrame:
        df = read_table(spark, source, name)
        table = SeasonTable(spark, f"{output_dir}/{name}.parquet", df.schema)
        table.fill_once(df)
        source_seasons = df.agg(F.collect_set("yearid")).first()[0]
        stored_seasons = table.seasons()
        seasons_to_reload = (
            [season]
            if season is not None
            else sorted(source_seasons)[-1:] + stored_seasons[-1:]
        )
        if (
            seasons_to_write := set(source_seasons)
            .difference(stored_seasons)
            .union(seasons_to_reload)
        ):
            table.replace(
                df.filter(F.col("yearid").isin(seasons_to_write)), seasons_to_write
            )
        return _count_rows_by_season(table.read())

    counts = run_concurrently(spark, snapshot_table, STATISTICS_TABLES)
    return union_with_label("table_name", dict(zip(STATISTICS_TABLES, counts)))


def _count_rows_by_season(df: DataFrame) -> DataFrame:
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy("yearid")
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows"))
    )
