"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import re
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import batched

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

_MAX_IO_THREADS = 16


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system and the fully qualified Hadoop path for ``path``."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether a path uses the ``file`` scheme (a local disk or mounted share)."""
    _, qualified_path = resolve_path(spark, path)
    return qualified_path.toUri().getScheme() == "file"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, qualified_path = resolve_path(spark, path)
    return file_system.exists(qualified_path)


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories that match a glob pattern."""
    file_system, qualified_path = resolve_path(spark, pattern)
    return len(file_system.globStatus(qualified_path) or ())


def literal(path: str) -> str:
    """Escape glob metacharacters so that readers interpret the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    file_system, qualified_path = resolve_path(spark, folder)
    if not file_system.exists(qualified_path):
        return []
    statuses = file_system.listStatus(qualified_path)
    # Join the paths in the JVM to keep the number of Py4J calls constant.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = (
        _get_java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0") if path)


def parallel_map[T, R](operation: Callable[[T], R], items: Iterable[T]) -> list[R]:
    """Apply a file operation to each item in a thread pool, since the work is I/O-bound."""
    with ThreadPoolExecutor(_MAX_IO_THREADS) as pool:
        return [
            result
            for batch in batched(items, 8 * _MAX_IO_THREADS)
            for result in pool.map(operation, batch)
        ]


def list_subfolders(
    spark: SparkSession, root: str, level_filters: Sequence[Callable[[str], bool]]
) -> list[str]:
    """List subdirectories relative to ``root``, applying one name filter per directory level."""
    matched_folders = [""]
    for name_filter in level_filters:
        listings = parallel_map(
            lambda folder: list_names(spark, f"{root}/{folder}"), matched_folders
        )
        matched_folders = [
            f"{folder}{name}/"
            for folder, names in zip(matched_folders, listings)
            for name in filter(name_filter, names)
        ]
    return [folder.rstrip("/") for folder in matched_folders]


def modified_ms(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in epoch milliseconds."""
    file_system, qualified_path = resolve_path(spark, path)
    return file_system.getFileStatus(qualified_path).getModificationTime()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, qualified_path = resolve_path(spark, folder)
    if not file_system.mkdirs(qualified_path):
        raise OSError(f"could not create {folder}")


def move(
    spark: SparkSession, source: str, target: str, stamp_ms: int | None = None
) -> None:
    """Move a file or directory without overwriting, optionally setting its modification time."""
    file_system, source_path = resolve_path(spark, source)
    _, target_path = resolve_path(spark, target)
    if stamp_ms is not None:
        file_system.setTimes(source_path, stamp_ms, -1)
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"could not move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically."""
    temp_path = f"{path}.draft"
    file_system, qualified_path = resolve_path(spark, temp_path)
    stream = file_system.create(qualified_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    file_system, qualified_path = resolve_path(spark, path)
    stream = file_system.open(qualified_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
