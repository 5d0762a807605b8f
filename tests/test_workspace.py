"""Tests for the lifecycle of scratch folders."""

from pathlib import Path
from urllib.parse import urlparse

from reelwise.workspace import (
    run_concurrently,
    create_scratch_folder,
    short_lived_tables,
)


def test_concurrently_created_folders_inherit_caller_scope(spark):
    def create_folder(name: str) -> Path:
        return Path(urlparse(create_scratch_folder(spark, name)).path)

    unscoped_folders = run_concurrently(spark, create_folder, ["first", "second"])
    with short_lived_tables(spark):
        scoped_folders = run_concurrently(spark, create_folder, ["third", "fourth"])
        assert all(folder.is_dir() for folder in scoped_folders)
    assert [folder.exists() for folder in unscoped_folders + scoped_folders] == [
        True,
        True,
        False,
        False,
    ]
