"""Partitioned Parquet tables with an explicit schema and support for idempotent writes.

Tables are plain directories that any Parquet reader can open. Each table supports one appending
job at a time, plus one concurrent rewrite job.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructField, StructType

from shoptrail.settings import default_settings, is_local_mode
from shoptrail.sources import files
from shoptrail.sources.rewrites import DeleteCallback, RewriteManager
from shoptrail.sources.workspace import Materialized, cached

# Maps output columns to ``_metadata`` fields: file path, file size and row index within the file.
_FILE_METADATA_COLUMNS = {
    "file": "file_path",
    "file_bytes": "file_size",
    "row_no": "row_index",
}
_FILE_METADATA_SCHEMA = "file string, file_bytes bigint, row_no bigint"

# Maximum number of partition values to collect for pruning the directory listing.
_PARTITION_COUNT_THRESHOLD = 1024
# Parallel partition discovery launches Spark jobs, which only add overhead in local mode.
_DRIVER_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024"
}
# Small writes are dominated by opening files, so they benefit from all cores despite their size.
_PARALLEL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}


def _cast(expression: str, field: StructField) -> str:
    return f"CAST({expression} AS {field.dataType.simpleString()}) AS {field.name}"


def _matches_partition_filter(
    column: str, wanted: Callable[[int], bool] | None, name: str
) -> bool:
    key, _, value = name.partition("=")
    return key == column and (wanted is None or wanted(int(value)))


@contextmanager
def not_among(
    incoming_df: DataFrame, stored_df: DataFrame, match_on: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield ``incoming_df.exceptAll(stored_df)``, shuffling only rows matching on ``match_on``."""
    if stored_df.isEmpty():
        yield incoming_df
        return
    with Materialized(incoming_df.select(*match_on).distinct()) as join_keys:
        stored_matches = Materialized(
            stored_df.join(join_keys.lookup, list(match_on), "left_semi")
        )
    with stored_matches:
        new_df, possible_duplicates_df = (
            incoming_df.join(stored_matches.lookup, list(match_on), how)
            for how in ("anti", "semi")
        )
        unmatched_df = possible_duplicates_df.select(
            stored_matches.frame.columns
        ).exceptAll(stored_matches.frame)
        yield new_df.unionByName(unmatched_df) if stored_matches.rows else incoming_df


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from any plan."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .selectExpr(*(_cast("NULL", field) for field in fields))
        .filter("false")
    )


class Table:
    """A Parquet table partitioned by ``partition_by``, whose last column must be an integer.

    Reading with ``with_files`` adds each row's source ``file``, its size ``file_bytes``, and the
    row index ``row_no``. Reads raise rather than expose a partially applied rewrite. Replaced
    files remain under ``_replaced`` unless the ``discard`` callback deletes them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str],
        discard: DeleteCallback | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self.partition_by = list(partition_by)
        self._schema_with_files = f"{schema}, {_FILE_METADATA_SCHEMA}"
        self._rewrites = RewriteManager(
            spark, self.path, len(self.partition_by), discard
        )

    def read(
        self, with_files: bool = False, **wanted: Callable[[int], bool]
    ) -> DataFrame:
        """Read the table with its declared schema. A table that was never written is empty.

        ``wanted`` maps integer partition columns to predicates that prune the directory listing.
        A DataFrame filter would prune partitions only after Spark has listed every file.
        """
        self._rewrites.require_none_pending()
        if wanted:
            level_filters = [
                partial(_matches_partition_filter, column, wanted.get(column))
                for column in self.partition_by
            ]
            folders = [
                f"{self.path}/{f}"
                for f in files.list_subfolders(self.spark, self.path, level_filters)
            ]
        else:
            folders = [self.path] if files.exists(self.spark, self.path) else []
        df = self._scan(self.path, folders)
        self._rewrites.require_none_pending()
        return df if with_files else df.drop(*_FILE_METADATA_COLUMNS)

    def read_partitions(
        self, values: Iterable[int], with_files: bool = False
    ) -> DataFrame:
        """Read the rows whose last partition column is in ``values``."""
        return self.read(
            with_files, **{self.partition_by[-1]: set(values).__contains__}
        )

    def read_from(self, min_value: int) -> DataFrame:
        """Read the rows whose last partition column is at least ``min_value``."""
        return self.read(**{self.partition_by[-1]: lambda value: value >= min_value})

    def read_near(
        self, df: DataFrame, with_files: bool = False, **wanted: Callable[[int], bool]
    ) -> DataFrame:
        """Read the stored rows whose partition value appears in ``df``.

        Matching uses the last partition column that has no predicate in ``wanted``.
        """
        column = next(
            name for name in reversed(self.partition_by) if name not in wanted
        )
        values_df = df.select(column).distinct()
        collected_values = {
            value
            for (value,) in values_df.orderBy(column).take(
                _PARTITION_COUNT_THRESHOLD + 1
            )
        }
        if len(collected_values) > _PARTITION_COUNT_THRESHOLD:
            stored_df = self.read(with_files, **wanted)
            return stored_df.join(values_df, column, "left_semi").select(
                stored_df.columns
            )
        return self.read(
            with_files, **wanted, **{column: collected_values.__contains__}
        )

    def read_folders(self, partitions: Materialized) -> DataFrame:
        """Read the partitions listed in ``partitions``, including file metadata columns."""
        candidates_df = self.read_near(partitions.frame, with_files=True)
        return candidates_df.join(partitions.lookup, self.partition_by, "left_semi")

    def partitions(self) -> list[int]:
        """Return the sorted values of the first partition column, which must be an integer."""
        is_partition = partial(_matches_partition_filter, self.partition_by[0], None)
        names = filter(is_partition, files.list_names(self.spark, self.path))
        return sorted(int(name.partition("=")[2]) for name in names)

    def last_partition(self) -> int:
        """Return the highest value in :meth:`partitions`, or 0 if there are none."""
        return max(self.partitions(), default=0)

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing data."""
        self._write(self._balance(df), self.path, "append")

    def append_missing(self, df: DataFrame, match_on: Sequence[str]) -> None:
        """Append the rows of ``df`` not already written by an earlier, possibly partial, attempt.

        Duplicates are preserved: a row supplied three times and stored once is appended twice.
        Full rows are compared only when their ``match_on`` keys match. Keys must not be null.
        """
        if not files.exists(self.spark, self.path):
            self.append(df)
            return
        with (
            cached(self._conform(df)) as incoming_df,
            not_among(incoming_df, self.read_near(incoming_df), match_on) as missing_df,
        ):
            self.append(missing_df)

    def append_atomically(self, df: DataFrame) -> None:
        """Append ``df`` atomically. Use for rows that cannot be replayed from a checkpoint."""
        self.rewrite(empty_frame(self.spark, _FILE_METADATA_SCHEMA), df)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all others unchanged."""
        self._write(self._balance(df), self.path, "overwrite")

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Rewrite the affected partitions with ``merge_fn(stored_df, updates_df)``."""
        if not files.exists(self.spark, self.path):
            self.replace_partitions(merge_fn(self.read(), updates_df))
            return
        self.recover()
        with cached(updates_df):
            stored_df = self.read_near(updates_df, with_files=True)
            if not updates_df.isEmpty():
                self.rewrite(
                    stored_df,
                    merge_fn(stored_df.drop(*_FILE_METADATA_COLUMNS), updates_df),
                )

    def rewrite(
        self,
        replaced_df: DataFrame,
        new_df: DataFrame,
        verify: Callable[[DataFrame], None] | None = None,
        is_arranged: bool = False,
    ) -> None:
        """Atomically replace the files in the ``file`` column of ``replaced_df`` with ``new_df``.

        ``verify`` receives the staged rows and may raise to abort before any existing file is
        touched. Set ``is_arranged`` to skip rebalancing and keep the partitioning of ``new_df``.
        """
        with self._rewrites.draft(replaced_df) as staging_dir:
            self._write(
                new_df if is_arranged else self._balance(new_df), staging_dir, "error"
            )
            if verify:
                verify(self._scan(staging_dir, [staging_dir]))

    def recover(self) -> None:
        """Complete an interrupted rewrite, if any."""
        self._rewrites.complete()

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream through Spark's exactly-once file sink."""
        writer = (
            self._conform(df).writeStream.format("parquet").option("path", self.path)
        )
        return writer.partitionBy(*self.partition_by)

    def _scan(self, root: str, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_frame(self.spark, self._schema_with_files)
        reader = self.spark.read.schema(self.schema).option("basePath", root)
        listing_settings = _DRIVER_LISTING_SETTINGS if is_local_mode(self.spark) else {}
        with default_settings(self.spark, listing_settings):
            df = reader.parquet(*map(files.literal, folders))
        metadata_exprs = (
            f"_metadata.{field} AS {name}"
            for name, field in _FILE_METADATA_COLUMNS.items()
        )
        return df.selectExpr(*self.schema.names, *metadata_exprs)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*(_cast(field.name, field) for field in self.schema))

    def _balance(self, df: DataFrame) -> DataFrame:
        """Rebalance so each small partition goes to one task and large ones span several."""
        return df.hint("rebalance", *self.partition_by)

    def _write(self, df: DataFrame, folder: str, mode: str) -> None:
        writer = (
            self._conform(df)
            .write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
        )
        with default_settings(df.sparkSession, _PARALLEL_WRITE_SETTINGS):
            writer.partitionBy(*self.partition_by).parquet(folder)
