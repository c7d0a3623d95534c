"""Streaming click deduplication, regardless of how often or how late a click is resent."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr, lit
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.times import truncate_to_hour
from shoptrail.operators.ingest import decode_clicks
from shoptrail.schemas import CLICK_FIELDS, CLICK_SCHEMA
from shoptrail.sources import files
from shoptrail.sources.tables import Table, not_among
from shoptrail.sources.workspace import cached
from shoptrail.streaming.runtime import (
    DEFAULT_TRIGGER,
    Trigger,
    for_each_batch,
    start_query,
)


def distinct_clicks_table(spark: SparkSession, path: str) -> Table:
    """Return the output table of :func:`start_dropping_resends`, partitioned by hour and generation."""
    schema = f"{CLICK_SCHEMA}, timestamp_hour bigint, generation bigint"
    return Table(spark, path, schema, ["timestamp_hour", "generation"])


def _get_generation_id(spark: SparkSession, checkpoint: str) -> int:
    """Get or create the checkpoint's generation ID, which is the timestamp of its first use."""
    generation_path = f"{checkpoint}/generation"
    if not files.exists(spark, generation_path):
        files.write_text(spark, generation_path, str(time.time_ns()))
    return int(files.read_text(spark, generation_path))


def _has_other_generations(output: Table, generation_id: int) -> bool:
    """Return whether another checkpoint has written clicks. Listing stops at the first match."""
    hour_paths = (
        f"{output.path}/timestamp_hour={hour}" for hour in output.partitions()
    )
    partition_names = (
        name
        for hour_path in hour_paths
        for name in files.list_names(output.spark, hour_path)
    )
    return any(name != f"generation={generation_id}" for name in partition_names)


def _deduplicate_clicks(clicks: DataFrame) -> DataFrame:
    """Return clicks not seen in earlier batches. Aggregating merges duplicates before the shuffle."""
    timestamped_df = clicks.withColumn("batch_time", current_timestamp())
    flagged_df = timestamped_df.groupBy(*CLICK_FIELDS).agg(
        expr("min(batch_time) = max(batch_time) AS is_new")
    )
    return flagged_df.filter("is_new").select(*CLICK_FIELDS, truncate_to_hour())


def start_dropping_resends(
    messages: DataFrame,
    output: Table,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Append each distinct click once, at a cost that scales with batch size rather than history.

    The state holds every click since the checkpoint was first used and costs one lookup per click.
    It has no watermark, since eviction would scan the entire state in every batch. To reset the
    state, periodically restart with a new checkpoint from any earlier offsets: clicks written under
    other checkpoints are looked up in the table, reading only the hour partitions a batch touches.
    If there are none, only the first batch of a run is checked against the table, since it may be a
    replay. No other job may append to the table during a run.
    """
    generation_id, may_be_replay = _get_generation_id(output.spark, checkpoint), True
    has_other_generations = _has_other_generations(output, generation_id)

    def append_clicks(clicks: DataFrame) -> None:
        output.append(clicks.withColumn("generation", lit(generation_id)))

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        nonlocal may_be_replay
        # Without the cache, the aggregation tasks would also have to buffer the next shuffle.
        with cached(batch_df):
            if may_be_replay or has_other_generations:
                existing_clicks = output.read_near(
                    batch_df,
                    generation=lambda gen: may_be_replay or gen != generation_id,
                )
                with not_among(
                    batch_df, existing_clicks.drop("generation"), ["adjusted_timestamp"]
                ) as new_clicks:
                    append_clicks(new_clicks)
            else:
                append_clicks(batch_df)
        may_be_replay = False

    writer = for_each_batch(
        _deduplicate_clicks(decode_clicks(messages)), write_batch
    ).outputMode("update")
    return start_query(output.spark, writer, checkpoint, trigger)
