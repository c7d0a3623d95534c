"""Archive maintenance: compaction, repair and retention.

Ingestion can run concurrently, even into the hours a job is modifying, but only one maintenance
job may run at a time. Failed jobs are safe to rerun. Files that a job removes are moved out of the
archive and passed to its ``discard`` callback.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, isnull, lit, pmod, struct, xxhash64

from shoptrail.operators.ingest import to_micro_batch_activity, flatten_input_props
from shoptrail.operators.metrics import count_actions_and_visitors, count_rows
from shoptrail.operators.offsets import (
    find_contained_ranges,
    find_messages_in_gaps,
    with_numeric_range,
)
from shoptrail.schemas import (
    ARCHIVE_PARTITION_KEYS,
    HOURLY_COUNTS_SCHEMA,
    OFFSET_RANGE_KEYS,
)
from shoptrail.settings import default_settings
from shoptrail.sources.archive import Archive
from shoptrail.sources.tables import Table
from shoptrail.sources.workspace import Materialized

TARGET_FILE_BYTES = 128 << 20

_PARTITION_COLUMNS = list(ARCHIVE_PARTITION_KEYS)

_UNSORTED_WRITE_CONF = {
    # Sorting by partition would buffer all of a task's rows uncompressed, so keep one writer open
    # per partition instead. With Spark's default split sizes, a task reads at most 32 files.
    "spark.sql.maxConcurrentOutputFileWriters": "64",
    # Make the session's other writes decide at runtime whether to sort. A write planned without a
    # sort would fail once the setting above is reverted.
    "spark.sql.optimizer.plannedWrite.enabled": "false",
}


class RowCountMismatch(RuntimeError):
    """Raised when a copy's per-partition row counts differ from the original's."""


def get_partition_sizes(archive: Archive) -> DataFrame:
    """Return the data file count and total bytes for each partition."""
    return (
        archive.data_files()
        .groupBy(*_PARTITION_COLUMNS)
        .agg(
            count("*").alias("folder_files"), F.sum("file_bytes").alias("folder_bytes")
        )
    )


def _validate_row_counts(original_df: DataFrame, compacted_df: DataFrame) -> None:
    expected = count_rows(original_df, _PARTITION_COLUMNS, "stored")
    actual = count_rows(compacted_df, _PARTITION_COLUMNS, "copied")
    joined_df = expected.join(actual, _PARTITION_COLUMNS, "full")
    if mismatch := joined_df.filter(~col("stored").eqNullSafe(col("copied"))).first():
        raise RowCountMismatch(
            f"the compacted copy differs from the archive: {mismatch.asDict()}"
        )


def compact(
    archive: Archive,
    target_file_bytes: int = TARGET_FILE_BYTES,
    before_hour: int | None = None,
) -> int:
    """Compact partitions with more files than their size requires; return the number compacted.

    If ``before_hour`` is set, only earlier hours are compacted. The old files are replaced only
    after the new files' row counts have been validated.
    """
    archive.recover()
    partition_sizes = get_partition_sizes(archive)
    if before_hour is not None:
        partition_sizes = partition_sizes.filter(col("timestamp_hour") < before_hour)
    target_files = ceil(col("folder_bytes") / target_file_bytes)
    fragmented_df = partition_sizes.withColumn("wanted", target_files).filter(
        col("folder_files") > target_files
    )

    with Materialized(
        fragmented_df, widest=F.max("wanted"), total=F.sum("folder_bytes")
    ) as plan:
        if not plan.rows:
            return 0
        num_tasks = max(
            archive.spark.sparkContext.defaultParallelism,
            plan.metrics["widest"],
            plan.metrics["total"] // target_file_bytes,
        )
        existing_df = archive.read_near(plan.frame, with_files=True).join(
            plan.lookup, _PARTITION_COLUMNS
        )
        output_file_id = F.hash(*_PARTITION_COLUMNS) + pmod(
            xxhash64("file", "row_no"), "wanted"
        )
        archive.rewrite(
            existing_df,
            existing_df.repartitionById(
                num_tasks, pmod(output_file_id, num_tasks).cast("int")
            ),
            verify=lambda compacted_df: _validate_row_counts(existing_df, compacted_df),
            is_arranged=True,
        )
        return plan.rows


def drop_reread_batches(archive: Archive) -> DataFrame:
    """Remove batches whose offset range was fully replayed by a larger batch after a restart.

    Only the affected partitions are rewritten. Returns them with their ``rows_dropped`` counts.
    """
    archive.recover()
    existing_df = archive.read()
    with Materialized(
        find_contained_ranges(existing_df).withColumn("reread", lit(True))
    ) as replayed_ranges:

        def flag_replayed(df: DataFrame) -> DataFrame:
            with_offsets = with_numeric_range(df.withColumn("row", struct(*df.columns)))
            return with_offsets.join(
                replayed_ranges.lookup, list(OFFSET_RANGE_KEYS), "left"
            ).select("row.*", "reread")

        dropped_counts = Materialized(
            count_rows(
                flag_replayed(existing_df).filter("reread"),
                _PARTITION_COLUMNS,
                "rows_dropped",
            )
        )
        if dropped_counts.rows:
            affected_df = archive.read_folders(dropped_counts)
            retained_df = flag_replayed(affected_df).filter(isnull("reread"))
            # Broadcast joins preserve the stored row layout, so no shuffle is needed.
            skip_shuffle = replayed_ranges.is_small and dropped_counts.is_small
            with default_settings(
                archive.spark, _UNSORTED_WRITE_CONF if skip_shuffle else {}
            ):
                archive.rewrite(affected_df, retained_df, is_arranged=skip_shuffle)
    return dropped_counts.frame


def backfill_gaps(
    archive: Archive, messages: DataFrame, from_hour: int | None = None
) -> DataFrame:
    """Append clicks from ``messages`` that fall in gaps left by lost batches or skipped offsets.

    The new offset ranges stay within the gaps, so the job is idempotent. Expired or erased batches
    do not count as gaps. ``from_hour`` excludes clicks from earlier hours. Returns the new rows.
    """
    archive.recover()
    with Materialized(
        find_messages_in_gaps(messages, archive.ranges())
    ) as missing_messages:
        activity = to_micro_batch_activity(missing_messages.frame, apart_by=["gap_end"])
        if from_hour is not None:
            activity = activity.filter(col("timestamp_hour") >= from_hour)
        recovered = Materialized(flatten_input_props(activity))
    if recovered.rows:
        archive.append_atomically(recovered.frame)
    return recovered.frame


class ExpiredHours:
    """Metrics for hours that expired from the archive, and the paths of their source files.

    Late clicks for an already expired hour produce additional rows with a higher ``expiry_no``.
    """

    def __init__(self, spark: SparkSession, path: str):
        metrics_schema = (
            f"{HOURLY_COUNTS_SCHEMA}, unique_visitors bigint, expiry_no int"
        )
        self.figures = Table(spark, f"{path}/figures", metrics_schema, ["expiry_no"])
        self._files = Table(
            spark, f"{path}/files", "path string, expiry_no int", ["expiry_no"]
        )

    def save(self, rows_with_files: DataFrame, files: DataFrame) -> None:
        """Save metrics for the ``files`` that no previous run has processed."""
        expiry_no = lit(self._files.last_partition() + 1)
        with Materialized(
            files.select("file").subtract(self._files.read().select("path"))
        ) as new_files:
            metrics = count_actions_and_visitors(
                rows_with_files.join(new_files.lookup, "file")
            )
            self.figures.replace_partitions(metrics.withColumn("expiry_no", expiry_no))
            processed_files = new_files.frame.toDF("path").withColumn(
                "expiry_no", expiry_no
            )
            self._files.replace_partitions(processed_files)


def expire_hours(
    archive: Archive, before_hour: int, summary: ExpiredHours
) -> DataFrame:
    """Remove the hours before ``before_hour`` after saving their metrics and offset ranges.

    Returns the expired partitions with their ``rows_deleted`` counts.
    """
    archive.recover()
    expired_df = archive.read(
        with_files=True, timestamp_hour=lambda hour: hour < before_hour
    )
    files = Materialized(expired_df.groupBy(*_PARTITION_COLUMNS, "file").count())
    if files.rows:
        summary.save(expired_df, files.frame)
        archive.save_ranges(expired_df)
        archive.rewrite(files.frame, expired_df.limit(0))
    return files.frame.groupBy(*_PARTITION_COLUMNS).agg(
        F.sum("count").alias("rows_deleted")
    )
