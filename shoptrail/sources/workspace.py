"""Working directories on shared cluster storage, and intermediate results materialized in them."""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from shoptrail.settings import default_settings, is_local_mode
from shoptrail.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
BROADCAST_LIMIT_SETTING = "spark.shoptrail.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20

_TEMP_CACHE_SETTINGS = {
    # For a short-lived cache, compression costs nearly as much as recomputing the rows.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Allow AQE to coalesce the small partitions of a cached aggregate.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
_WORD_BYTES = 8

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _configured_folder(spark: SparkSession) -> str | None:
    return (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all nodes: the configured one, or else the warehouse.

    On a cluster, falling back to a local warehouse path raises an error, as it may not be shared.
    """
    if configured := _configured_folder(spark):
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if not is_local_mode(spark) and (
        not warehouse or files.is_mounted(spark, warehouse)
    ):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return warehouse.rstrip("/")


class Workspace:
    """A new, uniquely named working directory owned by this run.

    This is the only class in the library that deletes files, and only within the directory it
    created. When used as a context manager, it deletes the directory on exit. A workspace that
    falls back to the warehouse is deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, prefix: str, parent: str | None = None):
        self.spark = spark
        root_path = f"{parent or f'{get_shared_folder(spark)}/shoptrail'}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._root = files.resolve_path(spark, root_path)
        self.root: str = self._root.toString()
        files.make_folder(spark, self.root)
        if not (parent or _configured_folder(spark)):
            self.release_on_exit()

    def path(self, name: str) -> str:
        """Return the path of ``name`` inside the workspace."""
        return f"{self.root}/{name}"

    def remove(self, path: str) -> None:
        """Delete a file or directory in the workspace. Raise ``ValueError`` for any other path."""
        _, resolved_path = files.resolve_path(self.spark, path)
        if not resolved_path.toString().startswith(f"{self.root}/"):
            raise ValueError(f"{path} is not part of the workspace {self.root}")
        self._file_system.delete(resolved_path, True)

    def release(self) -> None:
        """Delete the workspace and all its contents."""
        self._file_system.cancelDeleteOnExit(self._root)
        self._file_system.delete(self._root, True)

    def release_on_exit(self) -> None:
        """Delete the workspace when the application exits, unless it was already released."""
        self._file_system.deleteOnExit(self._root)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.release()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release all intermediate results materialized within the block when it exits.

    Long-running applications should wrap each report run, and the use of its result, in a scope.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


class Materialized:
    """A DataFrame computed once and written to shared storage, with metrics observed on write.

    ``frame`` has its lineage truncated and survives executor loss. ``metrics`` holds the results of
    the named aggregates passed in. The files are deleted by :meth:`release`, on leaving a ``with``
    block or :func:`scratch_scope`, or when the application exits.
    """

    def __init__(self, source: DataFrame, **metrics: Column):
        spark = source.sparkSession
        self._workspace = Workspace(spark, "scratch")
        self._workspace.release_on_exit()
        if scope := _scope.get():
            scope.callback(self.release)
        path = self._workspace.path("rows")

        row_size_sql = " + ".join(
            _uncompressed_size_sql(f"`{f.name}`", f.dataType) for f in source.schema
        )
        observation = Observation()
        source.observe(
            observation,
            F.expr("count(*) AS rows"),
            F.expr(f"sum({row_size_sql}) AS bytes"),
            *(aggregate.alias(name) for name, aggregate in metrics.items()),
        ).write.parquet(path)

        self.metrics = dict(observation.get)
        self.rows: int = self.metrics.pop("rows")
        self.bytes: int = self.metrics.pop("bytes") or 0
        self.frame = spark.read.schema(source.schema).parquet(path)

    @property
    def is_small(self) -> bool:
        """Whether the measured size is within the session's broadcast threshold."""
        threshold = self.frame.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, None)
        return self.bytes <= int(threshold or DEFAULT_BROADCAST_LIMIT)

    @property
    def lookup(self) -> DataFrame:
        """The DataFrame with a join hint, for use as the lookup side of a join.

        Uses a broadcast join if :attr:`is_small` is true. Otherwise uses a sort-merge join, so AQE
        can split skewed keys across tasks.
        """
        return self.frame.hint("broadcast" if self.is_small else "merge")

    def release(self) -> None:
        """Delete the files. ``frame`` cannot be read afterwards."""
        self._workspace.release()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.release()


def _uncompressed_size_sql(expr: str, data_type: DataType) -> str:
    """Build SQL for a value's uncompressed size in bytes. File sizes understate broadcast cost."""
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _uncompressed_size_sql(f"map_entries({expr})", ArrayType(entry_type))
    if isinstance(data_type, StructType):
        size_sql = " + ".join(
            _uncompressed_size_sql(f"{expr}.`{f.name}`", f.dataType) for f in data_type
        )
    elif isinstance(data_type, ArrayType):
        item_size_sql = _uncompressed_size_sql("item", data_type.elementType)
        size_sql = f"aggregate({expr}, 0L, (total, item) -> total + {item_size_sql})"
    elif isinstance(data_type, StringType | BinaryType):
        size_sql = f"octet_length({expr})"
    else:
        return f"{_WORD_BYTES}L"
    return f"{_WORD_BYTES}L + coalesce({size_sql}, 0)"


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within a ``with`` block and unpersist it on exit."""
    with default_settings(df.sparkSession, _TEMP_CACHE_SETTINGS):
        df.persist()
        try:
            yield df
        finally:
            df.unpersist()
