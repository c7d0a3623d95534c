"""Commit protocol for replacing a table's data files, writing the new files only once.

A rewrite stages its new files alongside the table data, with a manifest of the files they replace.
A single rename commits the rewrite by marking it *pending*. From then on it must be completed, by a
later run if necessary. Only files in the manifest are removed, so concurrent appends are preserved.

This module deletes nothing. Replaced files are moved under ``_replaced`` for the table's owner to
clean up.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import collect_list, substring_index

from shoptrail.sources import files
from shoptrail.sources.workspace import Workspace

# Cleanup callback supplied by the table's owner, called with the path of each obsolete directory.
DeleteCallback = Callable[[str], None]

_MANIFEST_SCHEMA = "folder string, names array<string>"


class RewritePendingError(RuntimeError):
    """Raised when a table cannot be read because a rewrite is only partially applied."""


class RewriteManager:
    """Manage rewrites, one at a time, of a table with ``depth`` partition levels under ``root``."""

    def __init__(
        self, spark: SparkSession, root: str, depth: int, discard: DeleteCallback | None
    ):
        self._spark = spark
        self._root = root
        self._depth = depth
        self._discard = discard
        # Readers skip directories whose names start with an underscore.
        self._pending = f"{root}/_pending"

    def require_none_pending(self) -> None:
        """Raise if a committed rewrite is still being applied or was interrupted."""
        if files.exists(self._spark, self._pending):
            raise RewritePendingError(
                f"{self._root} is amid a rewrite; if its job died, run it again"
            )

    @contextmanager
    def draft(self, replaced_df: DataFrame) -> Iterator[str]:
        """Yield a staging directory whose files replace each ``file`` in ``replaced_df`` on exit.

        If the block raises, the table is left unchanged.
        """
        relative_path = substring_index("file", "/", -self._depth - 1)
        files_by_folder = (
            replaced_df.select("file")
            .distinct()
            .groupBy(substring_index(relative_path, "/", self._depth).alias("folder"))
        )
        manifest_df = files_by_folder.agg(
            collect_list(substring_index("file", "/", -1)).alias("names")
        )
        with Workspace(
            self._spark, "rewrite", parent=f"{self._root}/_drafts"
        ) as staging:
            manifest_df.write.parquet(staging.path("list"))
            yield staging.path("new")
            files.move(self._spark, staging.root, self._pending)
        self.complete()

    def complete(self) -> None:
        """Apply the pending rewrite, if any. Each step is idempotent, so retries are safe."""
        spark = self._spark
        if not files.exists(spark, self._pending):
            return
        manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(
            files.literal(f"{self._pending}/list")
        )
        files.parallel_map(self._set_aside, manifest_df.toLocalIterator())
        level_filters = [lambda name: "=" in name] * self._depth
        files.parallel_map(
            self._bring_in,
            files.list_subfolders(spark, f"{self._pending}/new", level_filters),
        )

        obsolete_dir = f"{self._root}/_replaced/{uuid.uuid4().hex}"
        self._move_folder(self._pending, obsolete_dir)
        if self._discard:
            self._discard(obsolete_dir)

    def _set_aside(self, manifest_entry: Row) -> None:
        """Move a whole partition out with one rename, then restore files not in the manifest."""
        folder = unquote(manifest_entry.folder)
        replaced_names = set(map(unquote, manifest_entry.names))
        live_dir = f"{self._root}/{folder}"
        old_dir = f"{self._pending}/old/{folder}"
        if not files.exists(self._spark, old_dir):
            self._move_folder(live_dir, old_dir)
        live_names = set(files.list_names(self._spark, live_dir))
        # Object stores rename directories file by file, so an earlier move may be incomplete.
        for name in live_names & replaced_names:
            files.move(
                self._spark,
                f"{live_dir}/{name}",
                f"{self._pending}/old/{uuid.uuid4().hex}",
            )
        self._move_files(
            old_dir,
            live_dir,
            set(files.list_names(self._spark, old_dir)) - replaced_names - live_names,
        )

    def _bring_in(self, folder: str) -> None:
        live_dir = f"{self._root}/{folder}"
        staged_dir = f"{self._pending}/new/{folder}"
        staged_names, live_names = (
            set(files.list_names(self._spark, path)) for path in (staged_dir, live_dir)
        )
        self._move_files(staged_dir, live_dir, staged_names - live_names)

    def _move_folder(self, source: str, target: str) -> None:
        files.make_folder(self._spark, target.rpartition("/")[0])
        files.move(self._spark, source, target)

    def _move_files(self, source: str, target: str, names: set[str]) -> None:
        if names:
            files.make_folder(self._spark, target)
        for name in names:
            files.move(self._spark, f"{source}/{name}", f"{target}/{name}")
