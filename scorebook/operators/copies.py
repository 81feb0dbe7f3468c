"""Replicate rows according to a count column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES_PER_CHUNK = 50_000


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, and drop that column.

    Large counts are first split into chunks and spread across partitions. The partition count is
    explicit because Spark would otherwise coalesce the small input into one task before exploding.
    """
    columns = [name for name in df.columns if name != count_col]
    count = F.col(count_col).cast("bigint")
    chunk_size = F.lit(COPIES_PER_CHUNK).cast("bigint")
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.filter(count > 0)
        .withColumn("_made", F.explode(F.sequence(F.lit(0), count - 1, chunk_size)))
        .repartition(num_partitions, *columns, "_made")
        .withColumn("_left", F.least(count - F.col("_made"), chunk_size))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_left")))
        .select(*columns)
    )
