"""Shared Spark helpers for Arrow UDFs, intermediate tables, joins and output columns."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import scorebook
from scorebook.filesystem import FileSystem
from scorebook.llm.arrays import SLICE_BYTES, slice_by_bytes, rebatch_by_key
from scorebook.workspace import StoredTable, get_shared_folder, store

BatchFunction = Callable[[pa.RecordBatch], pa.RecordBatch]

# Shuffle files can be as large as the corpus and are not needed once a table is materialized.
_INTERMEDIATE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def sanitized_text() -> Column:
    """Return the `text` column, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def digest(value: Column) -> Column:
    """Return a 128-bit hash of a string or binary column for use as a join or grouping key."""
    return F.substring(F.unhex(F.sha2(value, 256)), 1, 16)


def store_intermediate(df: DataFrame, /, **metrics: Column) -> StoredTable:
    """Materialize `df` with `store`, using zstd compression and cleaning up its shuffle files."""
    conf = df.sparkSession.conf
    previous_conf = {name: conf.get(name) for name in _INTERMEDIATE_CONF}
    try:
        for name, value in _INTERMEDIATE_CONF.items():
            conf.set(name, value)
        return store(df, **metrics)
    finally:
        for name, value in previous_conf.items():
            conf.set(name, value)


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a column, overwriting any column of the same name."""
    struct_col = unique_column_name(df, "_fields")
    struct_df = df.withColumn(struct_col, struct)
    fields = struct_df.schema[struct_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def with_lookup(
    df: DataFrame, key: Column, lookup: StoredTable, output_col: str
) -> DataFrame:
    """Left join `key` to the first column of `lookup`, adding the match as struct `output_col`.

    Unmatched rows get null. If the lookup is too large to broadcast, the join still allows Spark
    to split skewed partitions.
    """
    lookup_df = lookup.broadcast_if_small()
    key_col = unique_column_name(df, "_key")
    struct_df = lookup_df.select(
        F.col(lookup_df.columns[0]).alias(key_col), F.struct("*").alias(output_col)
    )
    return df.withColumn(key_col, key).join(struct_df, key_col, "left").drop(key_col)


def join_summary(
    df: DataFrame, summary_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a summary with one row per key.

    Spark's skew join optimization applies only when both sides are shuffled for the join itself,
    not when one comes directly from an aggregation, so the summary is materialized first.
    """
    return df.join(store_intermediate(summary_df).broadcast_if_small(), key, how)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap `func` in an Arrow UDF and ship this library to the executors."""
    _ship_library(spark)

    def apply(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    # Mark the UDF nondeterministic, or Spark evaluates it twice when filtering on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Like `make_arrow_udf`, but call `func` on slices sized by the first column's text bytes."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = slice_by_bytes(columns[0])
        return pa.concat_arrays(
            [func(*(col[row_slice] for col in columns)) for row_slice in slices]
        )

    return make_arrow_udf(spark, apply_in_slices, return_type)


def map_texts(
    df: DataFrame, func: BatchFunction, schema: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Apply `func` to batches with about `slice_bytes` bytes of `text`, which must be non-null."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], slice_bytes):
                yield func(batch[row_slice])

    return map_partitions(df, apply, schema)


def map_groups(df: DataFrame, key: str, func: BatchFunction, schema: str) -> DataFrame:
    """Apply `func` to batches of complete groups, sorted by `key`. Group size must be bounded."""
    partitioned_df = df.repartition(key).sortWithinPartitions(key)
    return map_partitions(
        partitioned_df, lambda batches: map(func, rebatch_by_key(batches, key)), schema
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Ship this library to the executors and apply `func` with `mapInArrow`."""
    _ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


@cache
def _ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors, unless it was already deployed as an archive."""
    package_dir = Path(scorebook.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    # Executors added later also fetch the archive, so keep it outside any temporary workspace.
    path = f"{get_shared_folder(spark)}/scorebook/library-{uuid.uuid4().hex}.zip"
    fs = FileSystem(spark, path)
    fs.write_bytes(path, buffer.getvalue())
    spark.sparkContext.addPyFile(fs.absolute(path))
