"""Topic offset tracking: resume positions, consumer lag, gaps and overlaps.

A *positions* DataFrame holds the ``next_offset`` to read for each topic and partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, octet_length, when

from shoptrail.functions.times import arrival_ms, int_div
from shoptrail.operators.merges import union_all
from shoptrail.operators.skew import with_preceding_aggregates
from shoptrail.schemas import (
    ARCHIVE_PARTITION_KEYS,
    OFFSET_RANGE_KEYS,
    TOPIC_PARTITION_KEYS,
)
from shoptrail.sources.workspace import Materialized

_OFFSETS_PER_CHUNK = 1 << 20


def _max_offset_per_partition(df: DataFrame, next_offset: Column) -> DataFrame:
    return df.groupBy(*TOPIC_PARTITION_KEYS).agg(
        F.max(next_offset).alias("next_offset")
    )


def resume_positions(archive_rows: DataFrame) -> DataFrame:
    """Return the archive's end positions. Its string offsets are cast to compare numerically."""
    return _max_offset_per_partition(archive_rows, col("until_offset").cast("bigint"))


def folder_offset_ranges(archive_rows: DataFrame, count_col: str) -> DataFrame:
    """Return each archive partition's row count, in ``count_col``, and overall offset range."""
    start = col("from_offset").try_cast("bigint")
    end = col("until_offset").cast("bigint")
    return archive_rows.groupBy(*ARCHIVE_PARTITION_KEYS).agg(
        count("*").alias(count_col),
        F.min(start).cast("string").alias("from_offset"),
        F.max(end).cast("string").alias("until_offset"),
    )


def end_positions(messages: DataFrame) -> DataFrame:
    """Return the position just after the latest message in each topic partition."""
    return _max_offset_per_partition(messages, col("msg_offset") + 1)


def max_positions(*positions: DataFrame) -> DataFrame:
    """Return the highest position per topic partition across all inputs."""
    dfs = (df.select(*TOPIC_PARTITION_KEYS, "next_offset") for df in positions)
    return _max_offset_per_partition(union_all(dfs), col("next_offset"))


def _is_unread() -> Column:
    return col("next_offset").isNull() | (col("msg_offset") >= col("next_offset"))


def mark_unread(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Add ``is_unread``: true at or after the partition's position, or if it has no position."""
    joined = messages.join(positions, list(TOPIC_PARTITION_KEYS), "left")
    return joined.select(*messages.columns, _is_unread().alias("is_unread"))


def unread_messages(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each partition's messages at or after its position, or all if it has no position."""
    return mark_unread(messages, positions).filter("is_unread").drop("is_unread")


def lag_by_partition(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Compute the per-partition lag of a consumer starting from ``positions``."""
    saved_positions = Materialized(positions)
    backlog = (
        messages.join(saved_positions.lookup, list(TOPIC_PARTITION_KEYS), "left")
        .groupBy(*TOPIC_PARTITION_KEYS)
        .agg(
            (F.max("msg_offset") + 1).alias("end_offset"),
            count_if(_is_unread()).alias("pending_messages"),
            F.sum(when(_is_unread(), octet_length("msg_value"))).alias("pending_bytes"),
            F.min(when(_is_unread(), arrival_ms())).alias("oldest_pending"),
        )
    )
    return (
        saved_positions.frame.withColumnRenamed("next_offset", "saved_offset")
        .join(backlog, list(TOPIC_PARTITION_KEYS), "full")
        .fillna(0, ["pending_messages", "pending_bytes"])
    )


def _with_covered_until(ranges: DataFrame, widest_first: bool) -> DataFrame:
    """Add ``covered_until``, the maximum end offset of the partition's preceding ranges."""
    start = col("from_offset").cast("bigint")
    end = col("until_offset").cast("bigint")
    return with_preceding_aggregates(
        ranges,
        keys=TOPIC_PARTITION_KEYS,
        chunk=int_div(start, _OFFSETS_PER_CHUNK),
        order=[start, end.desc() if widest_first else end],
        aggregate=F.max,
        covered_until=end,
    )


def with_numeric_range(archive_rows: DataFrame) -> DataFrame:
    """Cast ``from_offset`` and ``until_offset`` from string to bigint."""
    return archive_rows.withColumns(
        {name: col(name).cast("bigint") for name in ("from_offset", "until_offset")}
    )


def _distinct_ranges(archive_rows: DataFrame) -> DataFrame:
    return with_numeric_range(archive_rows).select(*OFFSET_RANGE_KEYS).distinct()


def find_gaps_and_overlaps(archive_rows: DataFrame) -> DataFrame:
    """Find offset ranges that leave a ``gap`` after, or ``overlap`` with, the preceding ranges."""
    start = col("from_offset")
    covered_until = col("covered_until")
    is_gap = start > covered_until
    overlap_size = least(covered_until, "until_offset") - start
    return (
        _with_covered_until(_distinct_ranges(archive_rows), widest_first=False)
        .filter(start != covered_until)
        .withColumn("kind", when(is_gap, "gap").otherwise("overlap"))
        .withColumn(
            "offset_count", when(is_gap, start - covered_until).otherwise(overlap_size)
        )
    )


def find_messages_in_gaps(messages: DataFrame, archive_rows: DataFrame) -> DataFrame:
    """Find messages in gaps between archived offset ranges, adding each gap's ``gap_end``.

    Gaps and messages are merged in offset order to avoid comparing each message with many gaps.
    """
    gaps = Materialized(
        find_gaps_and_overlaps(archive_rows)
        .filter(col("kind") == "gap")
        .selectExpr(
            *TOPIC_PARTITION_KEYS,
            "covered_until AS msg_offset",
            "from_offset AS _opens_until"
        )
    ).frame
    offset = col("msg_offset")
    gap_until_offset = col("_opens_until")
    last_gap_ends = Materialized(_max_offset_per_partition(gaps, gap_until_offset))
    candidates = messages.join(last_gap_ends.lookup, list(TOPIC_PARTITION_KEYS)).filter(
        ~_is_unread()
    )
    merged = with_preceding_aggregates(
        candidates.unionByName(gaps, allowMissingColumns=True),
        keys=TOPIC_PARTITION_KEYS,
        chunk=int_div(offset, _OFFSETS_PER_CHUNK),
        order=[offset, gap_until_offset.asc_nulls_last()],
        aggregate=F.max,
        gap_end=gap_until_offset,
    )
    in_gap = gap_until_offset.isNull() & (offset < col("gap_end"))
    return merged.filter(in_gap).select(*messages.columns, "gap_end")


def find_contained_ranges(archive_rows: DataFrame) -> DataFrame:
    """Return the numeric offset ranges fully contained in a wider range of the same partition."""
    return (
        _with_covered_until(_distinct_ranges(archive_rows), widest_first=True)
        .filter(col("covered_until") >= col("until_offset"))
        .select(*OFFSET_RANGE_KEYS)
    )
