"""Helpers for starting streaming queries and inspecting their state while they run."""

import logging
import threading
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

from pyspark import inheritable_thread_target
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from shoptrail.operators.ingest import BATCH_INTERVAL_MS
from shoptrail.settings import changed_settings, default_settings, is_local_mode
from shoptrail.sources import files
from shoptrail.sources.tables import empty_frame
from shoptrail.sources.workspace import cached

# Keyword arguments for ``DataStreamWriter.trigger``.
Trigger = Mapping[str, str | bool]
# A ``foreachBatch`` callback, which receives the micro-batch and its batch ID.
BatchConsumer = Callable[[DataFrame, int], None]


def processing_time_trigger(interval_ms: int) -> Trigger:
    """Return a trigger that starts a batch every ``interval_ms`` until the query is stopped."""
    return {"processingTime": f"{interval_ms} milliseconds"}


DEFAULT_TRIGGER: Trigger = processing_time_trigger(BATCH_INTERVAL_MS)
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

POLL_SECONDS = 1

_PROGRESS_POLL_SECONDS = 0.25
_SESSION_WINDOW_COLUMN = "session_window"
_AQE_ENABLED_SETTING = "spark.sql.adaptive.enabled"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# A query copies the session's settings when it starts, so these are only needed until then.
_QUERY_SETTINGS = {
    # State grows with the number of visitors, so keep it on disk and checkpoint only the changes.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge a hot key's session windows in each task before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# A mounted file system has atomic renames and Hadoop's own checksum files. Spark's defaults would
# spawn several shell processes there for every checkpoint file.
_MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def _storage_settings(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    return _MOUNTED_CHECKPOINT_SETTINGS if files.is_mounted(spark, checkpoint) else {}


def start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, trigger: Trigger
) -> StreamingQuery:
    """Start a streaming query, resuming from ``checkpoint`` if it has run before."""
    settings = _QUERY_SETTINGS | _storage_settings(spark, checkpoint)
    if is_local_mode(spark):
        # Each shuffle partition has its own state store, so small partitions cannot be coalesced.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with default_settings(spark, settings):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def for_each_batch(stream: DataFrame, consumer: BatchConsumer) -> DataStreamWriter:
    """Return a writer that calls ``consumer`` with each micro-batch and its batch ID.

    Spark disables AQE for stateful queries, and with it the splitting of skewed keys and large
    output partitions. ``consumer`` is stateless, so it runs with the session's AQE setting restored.
    """
    aqe_settings = {
        _AQE_ENABLED_SETTING: stream.sparkSession.conf.get(_AQE_ENABLED_SETTING)
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with changed_settings(batch_df.sparkSession, aqe_settings):
            consumer(batch_df, batch_id)

    return stream.writeStream.foreachBatch(process_batch)


def fan_out(consumers: Sequence[BatchConsumer]) -> BatchConsumer:
    """Return a consumer that computes each batch once and runs ``consumers`` on it concurrently."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Each thread inherits the query's job group, so stopping the query stops its jobs too.
        targets = [
            inheritable_thread_target(batch_df.sparkSession)(consumer)
            for consumer in consumers
        ]
        with cached(batch_df), ThreadPoolExecutor(len(targets)) as pool:
            if len(targets) > 1:
                # Populate the cache first, or executors recompute each other's unfinished blocks.
                batch_df.count()
            for future in [
                pool.submit(target, batch_df, batch_id) for target in targets
            ]:
                future.result()

    return process_batch


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


def read_session_state(spark: SparkSession, checkpoint: str, schema: str) -> DataFrame:
    """Read the open sessions of a session window aggregation, as of its latest committed batch.

    ``schema`` lists the state columns: the keys, the window, then the aggregates. Each aggregation
    buffer must equal its result (count, sum, min, max, sketch). The window is null if the query
    groups by the keys alone. Any application that can read the checkpoint may call this.
    """
    if not any(
        name.isdigit() for name in files.list_names(spark, f"{checkpoint}/commits")
    ):
        return empty_frame(spark, schema)
    # Reading needs the state store coordinator, which starts on first access to the query manager.
    _ = spark.streams
    with default_settings(spark, _storage_settings(spark, checkpoint)):
        state_df = spark.read.format("statestore").load(checkpoint)

    value_schema = StructType.fromDDL(schema)
    key_cols = []
    if _SESSION_WINDOW_COLUMN not in state_df.schema["value"].dataType.names:
        key_cols = [
            "key.*",
            lit(None)
            .cast(value_schema[_SESSION_WINDOW_COLUMN].dataType)
            .alias(_SESSION_WINDOW_COLUMN),
        ]
        value_schema = value_schema[
            value_schema.names.index(_SESSION_WINDOW_COLUMN) + 1 :
        ]
    # Buffers are named after their function, so names can collide; cast to rename them by position.
    return state_df.select(*key_cols, inline(array(col("value").cast(value_schema))))


def count_committed_batches(query: StreamingQuery) -> int:
    """Return the committed batch count from the latest progress report, or 0 if there is none."""
    progress = query.lastProgress
    # An idle query also reports progress, using the ID of the next batch.
    return progress.batchId + ("addBatch" in progress.durationMs) if progress else 0


def start_progress_monitor(
    spark: SparkSession, callback: Callable[[], None], during: StreamingQuery
) -> threading.Thread:
    """Start a polling thread that calls ``callback`` while ``during`` runs and once after it ends.

    A listener would be unreliable: PySpark makes hundreds of calls to deliver one event, so it lags
    behind fast batches, and Spark drops events when the listener queue is full.
    """

    def poll_query() -> None:
        is_active = True
        while is_active:
            with suppress(StreamingQueryException):
                during.awaitTermination(_PROGRESS_POLL_SECONDS)
            is_active = during.isActive
            try:
                callback()
            except Exception:
                logging.getLogger(__name__).exception(
                    "could not follow the query %s", during.id
                )

    monitor_thread = threading.Thread(
        target=inheritable_thread_target(spark)(poll_query), daemon=True
    )
    monitor_thread.start()
    return monitor_thread


class LiveViews:
    """Temporary views that are refreshed whenever a query commits new batches."""

    def __init__(
        self,
        spark: SparkSession,
        query: StreamingQuery,
        build_views: Callable[[], Mapping[str, DataFrame]],
    ):
        self.query = query
        self._define = build_views
        self._lock = threading.RLock()
        self._shown = 0
        self.refresh()
        self._follower = start_progress_monitor(
            spark, self._refresh_if_behind, during=query
        )

    def refresh(self) -> None:
        """Update the views to the latest committed batch."""
        with self._lock:
            committed_count = count_committed_batches(self.query)
            for name, df in self._define().items():
                df.createOrReplaceTempView(name)
            self._shown = committed_count

    def await_termination(self) -> None:
        """Wait for the query to terminate, then refresh the views with its final state."""
        self.query.awaitTermination()
        self.refresh()
        self._follower.join()

    def stop(self) -> None:
        """Stop the query. The views are no longer refreshed, so another job may reuse their names."""
        self.query.stop()
        self._follower.join()

    def _refresh_if_behind(self) -> None:
        with self._lock:
            if count_committed_batches(self.query) != self._shown:
                self.refresh()
