"""Helpers for inspecting data files and injecting failures that jobs must recover from."""

from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest

from shoptrail.sources import files


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def data_files(folder):
    """Map the relative path of each data file visible to readers to its modification time."""
    return {
        str(file.relative_to(folder)): file.stat().st_mtime_ns
        for file in Path(folder).rglob("part-*")
        if not str(file.relative_to(folder)).startswith(("_", "."))
    }


def delete_last_commit(checkpoint):
    """Delete the latest commit to simulate a crash between writing and committing a batch."""
    last_commit = max(
        Path(checkpoint, "commits").glob("[0-9]*"), key=lambda file: int(file.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@contextmanager
def crash_while_swapping(partition_path):
    """Inject and expect a crash between removing a partition's old files and adding new ones."""
    original_move = files.move

    def move_or_crash(spark, source, target, **options):
        if target.startswith(f"{partition_path}/"):
            raise SimulatedCrash
        original_move(spark, source, target, **options)

    with patch.object(files, "move", move_or_crash), pytest.raises(SimulatedCrash):
        yield
    assert not data_files(partition_path)


@contextmanager
def meanwhile(callback):
    """Run ``callback`` after a rewrite has staged its new files, just before it swaps them in."""
    original_move = files.move

    def move_with_callback(spark, source, target, **options):
        if target.endswith("/_pending"):
            callback()
        original_move(spark, source, target, **options)

    with patch.object(files, "move", move_with_callback):
        yield
