"""Plans that audit the dataset's archive and run maintenance on a staged copy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from shoptrail.functions.actions import COUNT_COLUMNS, action_is, sum_aggs
from shoptrail.functions.times import DAY_MS, SECOND_MS
from shoptrail.jobs import maintenance
from shoptrail.jobs.batch_layer import get_batch_table
from shoptrail.jobs.erasure import erase_visitors
from shoptrail.jobs.serving import VisitorSketches
from shoptrail.operators import offsets
from shoptrail.operators.metrics import count_actions, count_rows
from shoptrail.plans.batch_layer import NOON
from shoptrail.plans.sql_parts import (
    ACTION_COUNTS_EXPR,
    MESSAGE_CLICKS_CTE,
    POSITIONS_CTE,
    UNIQUE_VISITORS_EXPR,
)
from shoptrail.plans.staging import split_into_loads, stage_archive
from shoptrail.schemas import (
    ARCHIVE_PARTITION_KEYS,
    OFFSET_RANGE_KEYS,
    PRODUCT_HOUR_KEYS,
    TOPIC_PARTITION_KEYS,
)
from shoptrail.sources.dataset import Dataset
from shoptrail.sources.workspace import Materialized, Workspace

RETENTION_START = NOON * SECOND_MS - DAY_MS

RESUME_OFFSETS_SQL = f"WITH {POSITIONS_CTE} FROM positions"


def resume_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next offset to read for each archived topic partition.

    ``shoptrail.sources.topics.collect_offsets`` converts the result to a reader's starting offsets.
    """
    return offsets.resume_positions(Dataset(spark, data_dir).archive_rows())


CONSUMER_LAG_SQL = f"""
WITH {POSITIONS_CTE},
marked AS (
    SELECT *, msg_offset >= coalesce(next_offset, msg_offset) AS pending
    FROM positions FULL JOIN topic_messages USING (topic, kafka_partition)
)
SELECT topic, kafka_partition, max(next_offset) AS saved_offset, max(msg_offset) + 1 AS end_offset,
    count(*) FILTER (pending) AS pending_messages,
    coalesce(sum(octet_length(msg_value)) FILTER (pending), 0)::BIGINT AS pending_bytes,
    min(epoch_us(msg_timestamp) // 1000) FILTER (pending) AS oldest_pending
FROM marked GROUP BY topic, kafka_partition"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's consumer lag per topic partition, in messages, bytes and time."""
    messages = Dataset(spark, data_dir).messages()
    return offsets.lag_by_partition(messages, resume_offsets(spark, data_dir))


_RANGES_CTE = """
ranges AS (
    SELECT DISTINCT topic, kafka_partition,
        from_offset::BIGINT AS from_offset, until_offset::BIGINT AS until_offset
    FROM activity_archive
)"""

ARCHIVE_OFFSET_AUDIT_SQL = f"""
WITH {_RANGES_CTE},
covered AS (
    SELECT *, max(until_offset) OVER (
        PARTITION BY topic, kafka_partition ORDER BY from_offset, until_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS covered_until FROM ranges
)
SELECT *, CASE WHEN from_offset > covered_until THEN 'gap' ELSE 'overlap' END AS kind,
    CASE WHEN from_offset > covered_until THEN from_offset - covered_until
        ELSE least(covered_until, until_offset) - from_offset END AS offset_count
FROM covered WHERE from_offset <> covered_until"""


def archive_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and overlaps in the archive's offset ranges."""
    return offsets.find_gaps_and_overlaps(Dataset(spark, data_dir).archive_rows())


ARCHIVE_DROP_REREAD_BATCHES_SQL = f"""
WITH {_RANGES_CTE},
judged AS (
    SELECT *, coalesce(until_offset <= max(until_offset) OVER (
        PARTITION BY topic, kafka_partition ORDER BY from_offset, until_offset DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), false) AS dropped FROM ranges
)
SELECT a.topic, a.kafka_partition, a.timestamp_hour,
    count(*) FILTER (NOT dropped) AS rows_kept, count(*) FILTER (dropped) AS rows_dropped
FROM activity_archive a JOIN judged j
    ON a.topic = j.topic AND a.kafka_partition = j.kafka_partition
    AND a.from_offset::BIGINT = j.from_offset AND a.until_offset::BIGINT = j.until_offset
GROUP BY ALL"""


def archive_drop_reread_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete re-read batches from a copy of the archive; count rows kept and dropped per partition."""
    workspace = Workspace(spark, "archive-repair")
    archive = stage_archive(workspace, Dataset(spark, data_dir).archive_rows())
    dropped_counts = maintenance.drop_reread_batches(archive)
    retained_counts = count_rows(archive.read(), ARCHIVE_PARTITION_KEYS, "rows_kept")
    return retained_counts.join(
        dropped_counts, list(ARCHIVE_PARTITION_KEYS), "full"
    ).fillna(0, ["rows_kept", "rows_dropped"])


ARCHIVE_GAP_REFILL_SQL = f"""
WITH {MESSAGE_CLICKS_CTE.replace("topic_messages", "retained_messages")},
gaps AS (FROM ({ARCHIVE_OFFSET_AUDIT_SQL}) WHERE kind = 'gap'),
skipped AS (
    SELECT topic, kafka_partition FROM clicks JOIN gaps USING (topic, kafka_partition)
    WHERE msg_offset >= covered_until AND msg_offset < from_offset
)
SELECT topic, kafka_partition, count(*) FILTER (added) AS rows_added, count(*) AS rows_after
FROM (
    SELECT topic, kafka_partition, false AS added FROM activity_archive
    UNION ALL SELECT *, true FROM skipped
) GROUP BY ALL"""


def archive_gap_refill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill offset gaps in a copy of the archive from clicks still retained in the topic.

    Returns the added and final row counts per topic partition.
    """
    dataset = Dataset(spark, data_dir)
    archive = stage_archive(Workspace(spark, "archive-refill"), dataset.archive_rows())
    backfilled_rows = maintenance.backfill_gaps(archive, dataset.retained_messages())
    added_counts = count_rows(backfilled_rows, TOPIC_PARTITION_KEYS, "rows_added")
    final_counts = count_rows(archive.read(), TOPIC_PARTITION_KEYS, "rows_after")
    return added_counts.join(final_counts, list(TOPIC_PARTITION_KEYS), "right").fillna(
        0, ["rows_added"]
    )


# Assumes no archive partition exceeds the target file size.
ARCHIVE_COMPACTION_SQL = "SELECT *, 1::BIGINT AS folder_files FROM activity_archive"


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the archive in several appends, compact it, and return rows with partition file counts."""
    archive_rows = Dataset(spark, data_dir).archive_rows()
    loads = split_into_loads(archive_rows, by=F.hash(*OFFSET_RANGE_KEYS))
    archive = stage_archive(Workspace(spark, "archive-compaction"), *loads)
    maintenance.compact(archive)
    partition_sizes = Materialized(maintenance.get_partition_sizes(archive))
    compacted = archive.read().join(
        partition_sizes.lookup, list(ARCHIVE_PARTITION_KEYS)
    )
    return compacted.select(*archive_rows.columns, "folder_files")


ARCHIVE_RETENTION_SQL = f"""
SELECT topic, kafka_partition,
    count(*) FILTER (timestamp_hour >= {RETENTION_START}) AS rows_kept,
    count(*) FILTER (timestamp_hour < {RETENTION_START}) AS rows_deleted,
    min(timestamp_hour) FILTER (timestamp_hour >= {RETENTION_START}) AS oldest_kept_hour,
    max(until_offset::BIGINT) AS next_offset
FROM activity_archive GROUP BY ALL"""


def archive_retention(
    spark: SparkSession, data_dir: str, cutoff_hour: int = RETENTION_START
) -> DataFrame:
    """Delete expired hours from a copy of the archive; return a summary per topic partition."""
    workspace = Workspace(spark, "archive-retention")
    archive = stage_archive(workspace, Dataset(spark, data_dir).archive_rows())
    expired_hours = maintenance.ExpiredHours(spark, workspace.path("expired"))
    deleted_counts = maintenance.expire_hours(archive, cutoff_hour, expired_hours)
    retained_rows = archive.read().select(
        *TOPIC_PARTITION_KEYS, col("timestamp_hour").alias("kept_hour")
    )
    return (
        retained_rows.unionByName(deleted_counts, allowMissingColumns=True)
        .unionByName(archive.positions(), allowMissingColumns=True)
        .groupBy(*TOPIC_PARTITION_KEYS)
        .agg(
            count("kept_hour").alias("rows_kept"),
            coalesce(F.sum("rows_deleted"), lit(0)).alias("rows_deleted"),
            F.min("kept_hour").alias("oldest_kept_hour"),
            F.max("next_offset").alias("next_offset"),
        )
    )


ARCHIVE_ERASE_VISITORS_EXACT_SQL = f"""
WITH marked AS (
    SELECT * FROM activity_archive
    LEFT JOIN (SELECT DISTINCT visitor, true AS erased FROM click_events WHERE action = 'wishlist')
    USING (visitor)
)
SELECT product, timestamp_hour, count(*) - count(erased) AS rows_kept,
    count(erased) AS rows_erased, {ACTION_COUNTS_EXPR}, {UNIQUE_VISITORS_EXPR}
FROM (
    SELECT * REPLACE (if(erased, NULL, action) AS action, if(erased, NULL, visitor) AS visitor)
    FROM marked
) GROUP BY ALL"""


def archive_erase_visitors(
    spark: SparkSession, data_dir: str, request_action: str = "wishlist"
) -> DataFrame:
    """Erase visitors who performed ``request_action`` from a copy of the archive and its metrics.

    Returns the kept and erased row counts per product and hour, along with the corrected metrics.
    """
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "archive-erasure")
    archive = stage_archive(workspace, dataset.archive_rows())
    counts = get_batch_table(spark, workspace.path("counts"), workspace.remove)
    sketches = VisitorSketches(spark, workspace.path("sketches"), workspace.remove)
    counts.append(count_actions(dataset.archive_rows()))
    sketches.add(dataset.archive_rows())

    erasure_requests = dataset.clicks().filter(action_is(request_action))
    erased_counts = erase_visitors(erasure_requests, archive, counts, sketches.table)
    metric_cols = ["rows_kept", "rows_erased", *COUNT_COLUMNS, "unique_visitors"]
    return (
        count_rows(archive.read(), PRODUCT_HOUR_KEYS, "rows_kept")
        .unionByName(erased_counts, allowMissingColumns=True)
        .unionByName(counts.read(), allowMissingColumns=True)
        .unionByName(sketches.estimates(), allowMissingColumns=True)
        .groupBy(*PRODUCT_HOUR_KEYS)
        .agg(*sum_aggs(metric_cols))
        .fillna(0, metric_cols)
    )
