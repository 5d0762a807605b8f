"""Tests for versioned tables and scratch folders."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JError

from reelwise import workspace
from reelwise.sources import storage, versioned
from reelwise.sources.sinks import write_output
from reelwise.sources.versioned import VersionedTable
from tests.support import (
    Stopped,
    as_if_huge,
    assert_same_rows,
    create_dataframe,
    stopping_at,
)

SCHEMA = "id bigint, value string"


@pytest.fixture
def rows(spark):
    return lambda *values: create_dataframe(spark, list(values), SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, f"{tmp_path}/things", SCHEMA, ["id"])


def test_upsert_replaces_all_rows_with_matching_keys(table, rows):
    assert_same_rows(table.read(), [])
    table.replace(rows((1, "a"), (1, "b"), (2, "c")))
    table.add(rows((1, "d"), (3, "e")), "first")
    table.add(rows((3, "f"), (3, "g")), "second")
    assert_same_rows(table.read(), [(1, "d"), (2, "c"), (3, "f"), (3, "g")])
    assert_same_rows(table.read(before="second"), [(1, "d"), (2, "c"), (3, "e")])
    assert_same_rows(table.written_as("first"), [(1, "d"), (3, "e")])


def test_append_is_idempotent_across_retries(spark, tmp_path, rows):
    log = VersionedTable(spark, f"{tmp_path}/log", SCHEMA)
    log.add(rows((1, "a")), "first")
    with pytest.raises(Stopped), stopping_at("log"):
        log.add(rows((1, "a")), "second")
    assert_same_rows(log.read(), [(1, "a")])
    log.add(rows((1, "a")), "second")
    log.add(rows((1, "a")), "second")
    assert_same_rows(log.read(), [(1, "a"), (1, "a")])


def test_deleted_keys_stay_deleted_after_compaction(table, rows, monkeypatch):
    monkeypatch.setattr(versioned, "VERSIONS_PER_MERGE", 2)
    table.replace(rows((1, "a"), (2, "b"), (3, "c")))
    table.add(rows((2, "d")), "first", clearing=rows((1, None), (2, None)))
    table.add(rows((4, "e")), "second")
    assert_same_rows(table.read(), [(2, "d"), (3, "c"), (4, "e")])
    assert_same_rows(table.read(after="first"), [(2, "d"), (3, "c")])
    assert_same_rows(table.keys_changed_by("first"), [(1,), (2,)])
    with as_if_huge(table.spark):
        assert_same_rows(
            table.rows_of(table.spark.range(3).selectExpr("int(id) id")), [(2, "d")]
        )


@pytest.mark.parametrize("key", [["id"], []])
def test_long_history_has_bounded_read_and_write_amplification(
    spark, tmp_path, rows, key
):
    table = VersionedTable(spark, f"{tmp_path}/things", SCHEMA, key, in_order=True)
    records = [(i % 50, str(i)) for i in range(66)]
    n_folders_read = []
    for i, row in enumerate(records):
        table.add(rows(row), f"batch{i}")
        n_folders_read.append(
            len({Path(file).parent for file in table.read().inputFiles()})
        )
    assert_same_rows(table.read(), list(dict(records).items()) if key else records)
    assert (
        max(n_folders_read) < 2 * versioned.VERSIONS_PER_MERGE
        and n_folders_read[-1] == 3
    )
    all_versions = spark.read.option("recursiveFileLookup", True).parquet(table.path)
    assert all_versions.count() <= 3 * len(records)


def test_failed_first_run_leaves_no_output(spark, tmp_path):
    with pytest.raises(Exception, match="out of film"):
        write_output(
            spark.range(2).filter("raise_error('out of film') IS NULL"),
            f"{tmp_path}/out",
        )
    assert not (tmp_path / "out").exists()


def test_failed_write_preserves_previous_report(spark, tmp_path):
    storage.write_bytes(spark, f"{tmp_path}/report.json", b"{}")
    with pytest.raises(Py4JError):
        storage.write_bytes(spark, f"{tmp_path}/report.json", "text where bytes belong")
    assert (tmp_path / "report.json").read_text() == "{}"


def test_step_checkpointer_retains_only_latest_step(spark):
    checkpointer = workspace.StepCheckpointer(spark)
    folders = []
    with workspace.short_lived_tables(spark):
        for _ in range(3):
            with checkpointer.next():
                folders.append(
                    Path(urlparse(workspace.create_scratch_folder(spark, "step")).path)
                )
        assert [folder.exists() for folder in folders] == [False, False, True]
    assert not folders[-1].exists()


def test_failed_rerun_preserves_previous_output(spark, tmp_path):
    path = f"{tmp_path}/numbers"
    write_output(spark.range(5), path)
    write_output(spark.range(2), path)
    with pytest.raises(Exception, match="out of film"):
        write_output(spark.range(2).filter("raise_error('out of film') IS NULL"), path)
    assert_same_rows(spark.read.parquet(path), [(0,), (1,)])


def test_cleanup_removes_only_scoped_tables(spark, tmp_path):
    def get_table_folder(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    unscoped_folder = get_table_folder(workspace.materialize(spark.range(3), "lasting"))
    with workspace.short_lived_tables(spark):
        scoped_folder = get_table_folder(
            workspace.materialize(spark.range(3), "fleeting")
        )
    storage.delete_temp_folder(spark, str(tmp_path))
    assert (unscoped_folder.exists(), scoped_folder.exists(), tmp_path.exists()) == (
        True,
        False,
        True,
    )


def test_cluster_requires_shared_checkpoint_dir():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_spark = SimpleNamespace(sparkContext=mock_context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(mock_spark)
    mock_spark.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert workspace.new_folder(mock_spark, "pairs").startswith(
        "hdfs:///shared/reelwise/pairs-"
    )
