"""Archive of all ingested clicks, partitioned by topic, Kafka partition and hour."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from shoptrail.operators.offsets import resume_positions
from shoptrail.schemas import (
    ARCHIVE_PARTITION_KEYS,
    ARCHIVE_SCHEMA,
    OFFSET_RANGE_KEYS,
    OFFSET_RANGE_SCHEMA,
)
from shoptrail.sources import files
from shoptrail.sources.rewrites import DeleteCallback
from shoptrail.sources.tables import Table

REPLAY_BATCH_BYTES = 64 << 30


class Archive(Table):
    """The batch layer's input table, which also tracks consumed offsets per topic partition."""

    def __init__(
        self, spark: SparkSession, path: str, discard: DeleteCallback | None = None
    ):
        super().__init__(spark, path, ARCHIVE_SCHEMA, ARCHIVE_PARTITION_KEYS, discard)
        ranges_schema = f"{OFFSET_RANGE_SCHEMA}, save_no int"
        self._saved_ranges = Table(
            spark, f"{self.path}/_saved/ranges", ranges_schema, ["save_no"]
        )

    def data_files(self) -> DataFrame:
        """Return one row per data file, with its partition columns, ``file`` and ``file_bytes``."""
        first_rows_df = self.read(with_files=True).filter(col("row_no") == 0)
        return first_rows_df.select(*ARCHIVE_PARTITION_KEYS, "file", "file_bytes")

    def stream(self, max_batch_bytes: int = REPLAY_BATCH_BYTES) -> DataFrame:
        """Stream the archive in size-limited micro-batches, reading each file once, oldest first.

        Files written by compaction or repair are treated as new input, so restart the stream from
        scratch after either.
        """
        self._rewrites.require_none_pending()
        files.make_folder(self.spark, self.path)
        # Spark puts partition columns last, even if the first partition appears after startup.
        data_fields = [
            field for field in self.schema if field.name not in ARCHIVE_PARTITION_KEYS
        ]
        schema = StructType(
            data_fields + [self.schema[name] for name in ARCHIVE_PARTITION_KEYS]
        )
        reader = self.spark.readStream.schema(schema).option(
            "maxBytesPerTrigger", max_batch_bytes
        )
        return reader.parquet(self.path).select(*self.schema.names)

    def ranges(self, folder_ranges_df: DataFrame | None = None) -> DataFrame:
        """Return the offset ranges of all rows ever archived, without deduplicating them.

        If given, ``folder_ranges_df`` (the archive's ``folder_offset_ranges``) is used instead of
        scanning the currently stored rows.
        """
        stored_df = self.read() if folder_ranges_df is None else folder_ranges_df
        saved_df = self._saved_ranges.read()
        return stored_df.select(*OFFSET_RANGE_KEYS).union(
            saved_df.select(*OFFSET_RANGE_KEYS)
        )

    def save_ranges(self, df: DataFrame) -> None:
        """Save the offset ranges of rows about to be removed, so they are not ingested again."""
        save_no = lit(self._saved_ranges.last_partition() + 1).alias("save_no")
        self._saved_ranges.append(df.select(*OFFSET_RANGE_KEYS, save_no).distinct())

    def positions(self, folder_ranges_df: DataFrame | None = None) -> DataFrame:
        """Return the next offset to read for every topic partition ever archived.

        A missing or empty archive has no positions. Any other read error is raised, since
        starting without positions would silently skip messages. Pass the archive's current
        ``folder_offset_ranges`` as ``folder_ranges_df`` to avoid scanning it again.
        """
        return resume_positions(self.ranges(folder_ranges_df))

    def _scan(self, root: str, folders: Sequence[str]) -> DataFrame:
        # Partition paths encode empty and null values the same way, and topics are never null.
        return super()._scan(root, folders).fillna({"topic": ""})
