"""Tests for lossless CSV round trips, atomic table commits and write errors."""

import csv
from itertools import product

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from scorebook.errors import (
    CheckFailedError,
    ExtractError,
    MissingPathError,
    WriteDeniedError,
    WriteError,
)
from scorebook.filesystem import FileSystem
from scorebook.jvm import SPARK_ERRORS
from scorebook.sinks import parquet_tables, table_group
from scorebook.sinks.csv_files import (
    read_csv,
    read_csv_as_text,
    read_csv_file,
    write_csv_file,
    write_csv_folder,
)
from scorebook.sinks.destinations import Bucket
from scorebook.sinks.failures import writing_to
from scorebook.sinks.parquet_tables import SeasonTable, VersionedTable
from scorebook.sinks.table_group import PartitionOverwrite, TableGroup
from tests.support import assert_rows_equal, get_parquet_mtimes

TEXT_SCHEMA = "first string, number int, last string"

# Synthetic strings that CSV writers and readers are known to corrupt.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NULL",
    '"',
    '""',
    "\\",
    '\\"',
    ",",
    "#",
    "\t",
    "\n",
    "\r",
    "\r\n",
    "\0",
]
EDGE_CASE_STRINGS += ["\ufeff", "é", "\U0001f600", "\u2028", "x" * 30_000]


def make_failing_df(spark):
    return spark.range(10, numPartitions=2).filter(
        F.assert_true(F.col("id") < 7).isNull()
    )


def test_csv_folder_round_trips_edge_case_strings(spark, tmp_path):
    combined_strings = map("".join, product(EDGE_CASE_STRINGS[1:-1], repeat=3))
    data = [(text, None, text) for text in [*EDGE_CASE_STRINGS, *combined_strings]]
    write_csv_folder(spark.createDataFrame(data, TEXT_SCHEMA), str(tmp_path))
    assert_rows_equal(read_csv(spark, str(tmp_path), TEXT_SCHEMA), data)


@pytest.mark.parametrize("storage_joins_parts", [True, False])
def test_write_csv_file_merges_partitions_with_single_header(
    spark, tmp_path, monkeypatch, storage_joins_parts
):
    monkeypatch.setattr(FileSystem, "can_concatenate", lambda *_: storage_joins_parts)
    data = [(text, i, "end") for i, text in enumerate(EDGE_CASE_STRINGS)]
    path = write_csv_file(
        spark.createDataFrame(data, TEXT_SCHEMA), f"{tmp_path}/output", "Texts"
    )

    assert_rows_equal(read_csv(spark, path, TEXT_SCHEMA), data)
    assert [entry.name for entry in tmp_path.rglob("*")] == ["output", "Texts"]
    with open(path, newline="", encoding="utf-8") as file:
        stdlib_values = {row["first"] for row in csv.DictReader(file)}
    assert stdlib_values == set(EDGE_CASE_STRINGS) - {None}


@pytest.mark.parametrize("line_breaks", [False, True])
def test_csv_file_is_splittable_unless_it_has_multiline_fields(
    spark, tmp_path, line_breaks
):
    strings = [
        text
        for text in EDGE_CASE_STRINGS
        if line_breaks or text not in ("\n", "\r", "\r\n")
    ]
    data = [(text, i, text) for i, text in enumerate(strings * 3)]
    path = write_csv_file(
        spark.createDataFrame(data, TEXT_SCHEMA), str(tmp_path), "Texts"
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    assert_rows_equal(read_csv_file(session, path, TEXT_SCHEMA), data)
    partition_counts = (
        read_csv_as_text(session, path)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert sum(count for _, count in partition_counts) == len(data)
    assert (len(partition_counts) == 1) == line_breaks


def test_table_group_deletes_only_its_own_expired_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_group, "KEPT_VERSIONS", 2)
    TableGroup(spark, str(tmp_path), ids=F.col("id")).fill_once("ids", spark.range(1))
    group = TableGroup(spark, str(tmp_path), ids=F.col("id"))
    for row_count, cleared_partitions in [(3, []), (1, [2]), (1, []), (1, [])]:
        group.commit(
            {"ids": PartitionOverwrite(spark.range(row_count), cleared_partitions)}
        )
    assert sorted(int(path.name[1:11]) for path in (tmp_path / "ids").iterdir()) == [
        0,
        1,
        3,
        4,
    ]
    assert_rows_equal(group.read("ids"), [(0,), (1,)])


def test_failed_write_preserves_existing_file_and_removes_staging_files(
    spark, tmp_path
):
    write_csv_file(spark.range(1), f"{tmp_path}/output", "Numbers")
    with pytest.raises(WriteError, match="output/Numbers"):
        write_csv_file(make_failing_df(spark), f"{tmp_path}/output", "Numbers")
    assert (tmp_path / "output" / "Numbers").read_text() == "id\n0\n"
    assert [entry.name for entry in tmp_path.rglob("*")] == ["output", "Numbers"]


def test_write_csv_file_does_not_overwrite_directory(spark, tmp_path):
    (tmp_path / "Numbers").mkdir()
    with pytest.raises(WriteError, match="a folder has that name"):
        write_csv_file(spark.range(1), str(tmp_path), "Numbers")


def test_read_csv_rejects_schema_mismatch(spark, tmp_path):
    write_csv_folder(spark.range(1), str(tmp_path))
    with pytest.raises(SPARK_ERRORS):
        read_csv(spark, str(tmp_path), "year bigint").collect()


@pytest.mark.parametrize(
    ("java_class", "message", "expected"),
    [
        ("java.nio.file.AccessDeniedException", "403", WriteDeniedError),
        ("org.apache.hadoop.security.AccessControlException", "no", WriteDeniedError),
        ("java.io.FileNotFoundException", "x (Permission denied)", WriteDeniedError),
        ("java.io.FileNotFoundException", "404", MissingPathError),
        ("java.io.IOException", "disk full", WriteError),
    ],
)
def test_storage_failures_raise_specific_errors_with_path(
    spark, java_class, message, expected
):
    cause = getattr(spark._jvm, java_class)(message)
    with pytest.raises(WriteError, match="s3a://reports/Rankings") as exc_info:
        with writing_to("s3a://reports/Rankings"):
            raise Py4JJavaError(
                "failed", spark._jvm.java.lang.RuntimeException("task", cause)
            )
    assert exc_info.type is expected


def test_bucket_credentials_appear_in_storage_options_but_not_repr():
    # Dummy credentials for this test.
    bucket = Bucket(
        "s3a://reports/", "https://store.example.com", "made-up-key", "made-up-secret"
    )
    assert bucket.path("Rankings") == "s3a://reports/Rankings"
    assert bucket.storage_options()["fs.s3a.secret.key"] == "made-up-secret"
    assert "made-up" not in repr(bucket)
    assert Bucket("hdfs:///reports").storage_options() == {}


def test_versioned_table_can_commit_data_derived_from_current_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(ExtractError):
        table.read()
    table.commit(spark.range(2))
    table.commit(table.read().withColumn("id", F.col("id") + 10))
    reopened_table = VersionedTable(spark, str(tmp_path))
    assert reopened_table.version() == 1
    assert_rows_equal(reopened_table.read(), [(10,), (11,)])


def test_failed_rejected_or_interrupted_writes_are_not_visible_to_readers(
    spark, tmp_path
):
    def fail_validation(_df):
        raise CheckFailedError("refused")

    table = VersionedTable(spark, str(tmp_path))
    table.commit(spark.range(1))
    with pytest.raises(SPARK_ERRORS):
        table.commit(make_failing_df(spark))
    with pytest.raises(CheckFailedError):
        table.commit(spark.range(5), fail_validation)
    assert len(list(tmp_path.iterdir())) == 1

    spark.range(5).write.parquet(f"{tmp_path}/0000000001-ffff")
    assert_rows_equal(table.read(), [(0,)])
    table.commit(spark.range(2))
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_add_batch_is_idempotent(spark, tmp_path):
    def sum_ids(df):
        return df.agg(F.sum("id").alias("id"))

    table = VersionedTable(spark, str(tmp_path))
    for batch_id in (0, 0, 1, 1):
        total_df = table.add_batch(spark.range(3), batch_id, sum_ids)
    assert_rows_equal(total_df, [(6,)])


def test_versioned_table_deletes_only_its_own_expired_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(parquet_tables, "KEPT_VERSIONS", 2)
    VersionedTable(spark, str(tmp_path)).commit(spark.range(1))
    table = VersionedTable(spark, str(tmp_path))
    for _ in range(4):
        table.commit(spark.range(1))
    assert sorted(int(path.name[:10]) for path in tmp_path.iterdir()) == [0, 3, 4]


def test_season_partitions_are_overwritten_or_cleared_independently(spark, tmp_path):
    schema = "yearid int, games int"
    initial_df = spark.createDataFrame(
        [(None, 0), (2000, 1), (2001, 2), (2002, 3)], schema
    )
    table = SeasonTable(spark, str(tmp_path), initial_df.schema)
    table.fill_once(initial_df)
    mtimes_before = get_parquet_mtimes(tmp_path / "yearid=2000")

    table.replace(spark.createDataFrame([(2001, 20), (2003, 40)], schema), [2001, 2002])
    table.fill_once(initial_df)

    assert_rows_equal(table.read(), [(None, 0), (2000, 1), (2001, 20), (2003, 40)])
    assert get_parquet_mtimes(tmp_path / "yearid=2000") == mtimes_before


def test_unpartitioned_table_is_written_without_partition_by(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr("pyspark.sql.DataFrameWriter.partitionBy")
    group = TableGroup(spark, str(tmp_path))
    for ids_df in (spark.range(3), spark.range(0)):
        group.replace_undivided({"ids": ids_df})
        assert_rows_equal(group.read("ids"), ids_df.collect())
