"""Tests for the storage location, broadcast eligibility and cleanup of intermediate tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from scorebook import workspace
from scorebook.errors import ConfigurationError
from scorebook.filesystem import FileSystem
from scorebook.session import run_concurrently
from scorebook.workspace import (
    IterationCheckpoint,
    get_shared_folder,
    store,
    temporary_workspace,
)


def make_session_without_shared_folder(master: str):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=sc, conf={})


def test_tables_are_stored_in_configured_checkpoint_dir(spark):
    table = store(spark.range(5), total=F.sum("id"))
    assert table.path.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert table.measured == {"row_count": 5, "total": 10}


def test_shared_folder_is_optional_only_in_local_mode():
    assert get_shared_folder(make_session_without_shared_folder("local[2]")).startswith(
        "file:/"
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session_without_shared_folder("yarn"))


@pytest.mark.parametrize(
    ("most_bytes", "most_rows", "fits"),
    [
        ("10MB", 1000, True),
        ("10MB", 999, False),
        ("1k", 1000, False),
        ("-1", 1000, False),
    ],
)
def test_broadcast_respects_byte_and_row_thresholds(
    spark, monkeypatch, most_bytes, most_rows, fits
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", most_bytes)
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", most_rows)
    assert store(session.range(1000)).fits_broadcast is fits


def test_workspace_cleans_up_only_its_own_tables_on_failure(spark):
    outer_table = store(spark.range(1))
    with pytest.raises(ZeroDivisionError), temporary_workspace(spark):
        workspace_tables = [
            store(spark.range(1)),
            *run_concurrently(spark, store, [spark.range(1)]),
        ]
        assert all(Path(table.path).exists() for table in workspace_tables)
        raise ZeroDivisionError
    assert not any(Path(table.path).exists() for table in workspace_tables)
    assert Path(outer_table.path).exists()


def test_iteration_checkpoint_is_deleted_only_after_next_is_written(spark):
    checkpoint = IterationCheckpoint(spark)
    first = checkpoint.replace(spark.range(3))
    with pytest.raises(Exception, match="made-up failure"):
        checkpoint.replace(first.rows.filter(F.raise_error("made-up failure").isNull()))
    second = checkpoint.replace(first.rows.filter("id > 0"))
    assert second.row_count == second.rows.count() == 2
    assert not Path(first.path).exists()


def test_folder_not_created_by_current_run_is_not_removed(spark, tmp_path):
    with pytest.raises(ValueError, match="not made in this run"):
        FileSystem(spark, str(tmp_path)).remove_own_folder(str(tmp_path))
    assert tmp_path.exists()
