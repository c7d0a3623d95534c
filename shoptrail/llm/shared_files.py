"""Streaming reads and writes of binary files on shared storage.

Tasks access the files through PyArrow, so they can be on a mounted share, HDFS, S3, GCS or Azure.
"""

import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources import files

_BUFFER_BYTES = 1 << 20


def read_small_file(spark: SparkSession, path: str) -> bytes:
    """Read a whole file, such as a model or vocabulary, from any file system Spark supports."""
    file_system, resolved_path = files.resolve_path(spark, path)
    stream = file_system.open(resolved_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its fully qualified path. Raise if it is not empty."""
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    files.make_folder(spark, folder)
    return files.resolve_path(spark, folder)[1].toString()


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Recursively list the ``path`` of each matching file, partitioned by file size."""
    reader = spark.read.format("binaryFile").options(recursiveFileLookup=True)
    return reader.load(folder, pathGlobFilter=pattern).select("path")


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def open_file(path: str) -> BinaryIO:
    """Open a fully qualified path for reading within a task."""
    file_system, resolved_path = _resolve_filesystem(path)
    return io.BufferedReader(file_system.open_input_file(resolved_path), _BUFFER_BYTES)


@contextmanager
def create_file(path: str) -> Iterator[BinaryIO]:
    """Write a file atomically within a task, so the task is safe to retry."""
    file_system, resolved_path = _resolve_filesystem(path)
    temp_path = f"{resolved_path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        yield stream
    file_system.move(temp_path, resolved_path)
