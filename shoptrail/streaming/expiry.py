"""Running totals with an idle timeout based on broker timestamps.

Unlike processing time, this gives a replay or catch-up the same results as the live run.
Internally, non-click messages are grouped under one extra key with a null hour, to track stream time.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, unix_millis
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.sketches import estimate
from shoptrail.functions.times import truncate_to_day, time_slot_index
from shoptrail.operators.ingest import BATCH_INTERVAL_MS
from shoptrail.schemas import COUNTS_SCHEMA, PRODUCT_HOUR_KEYS, PRODUCT_HOUR_SCHEMA
from shoptrail.sources.tables import Table
from shoptrail.streaming.arrivals import Arrivals
from shoptrail.streaming.clocks import on_arrival_clock
from shoptrail.streaming.runtime import DEFAULT_TRIGGER, LiveViews, Trigger, start_query
from shoptrail.streaming.totals import (
    ACTIVITY_VIEW,
    IDLE_MS,
    SNAPSHOT_WINDOW_MS,
    VISITORS_VIEW,
    Totals,
    newest_per_key,
)

_COUNTS = Totals(sketch=False)
_SKETCHES = Totals(counts=False)
_TOTALS_BY_VIEW = {ACTIVITY_VIEW: _COUNTS, VISITORS_VIEW: _SKETCHES}


def _aggregate_with_idle_timeout(
    totals: Totals, arrivals: Arrivals, idle_ms: int, linger_ms: int = 0
) -> DataFrame:
    # Add 1 ms because a key that has been idle for exactly the timeout is still active.
    return totals.per_life(on_arrival_clock(arrivals, linger_ms + 1), idle_ms)


def _with_arrival_bounds(lifetimes: DataFrame, idle_ms: int) -> DataFrame:
    return lifetimes.withColumns(
        {
            "first_arrival": unix_millis("session_window.start"),
            "last_arrival": unix_millis("session_window.end") - idle_ms,
        }
    )


def _filter_click_lifetimes(lifetimes: DataFrame) -> DataFrame:
    return lifetimes.filter(col("timestamp_hour").isNotNull())


def _read_state(
    totals: Totals, spark: SparkSession, checkpoint: str, idle_ms: int
) -> tuple[DataFrame, Column]:
    """Return the key lifetimes in the state store and the latest message arrival time."""
    lifetimes = _with_arrival_bounds(totals.in_state(spark, checkpoint), idle_ms)
    return (
        _filter_click_lifetimes(lifetimes),
        lifetimes.agg(F.max("last_arrival")).scalar(),
    )


def expired_lifetimes_table(spark: SparkSession, path: str) -> Table:
    """Return the output table of :func:`start_expiring_counts`, partitioned by last click day."""
    schema = (
        f"{PRODUCT_HOUR_SCHEMA}, first_arrival bigint, last_arrival bigint, {COUNTS_SCHEMA}, "
        "timestamp_day bigint"
    )
    return Table(spark, path, schema, ["timestamp_day"])


def start_expiring_counts(
    arrivals: Arrivals,
    expired: Table,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    idle_ms: int = IDLE_MS,
) -> StreamingQuery:
    """Maintain running action counts, moving a key's final counts to ``expired`` on idle timeout."""
    lifetimes = _filter_click_lifetimes(
        _with_arrival_bounds(
            _aggregate_with_idle_timeout(_COUNTS, arrivals, idle_ms), idle_ms
        )
    )
    writer = expired.stream_writer(
        lifetimes.select("*", truncate_to_day("last_arrival"))
    )
    return start_query(expired.spark, writer, checkpoint, trigger)


def read_lifetimes(
    expired: Table, checkpoint: str, idle_ms: int = IDLE_MS
) -> DataFrame:
    """Return all key lifetimes seen by :func:`start_expiring_counts`, with an ``expired`` flag."""
    expired_df = expired.read().drop("timestamp_day")
    active_df, _ = _read_state(_COUNTS, expired.spark, checkpoint, idle_ms)
    return expired_df.withColumn("expired", lit(True)).union(
        active_df.select(*expired_df.columns, lit(False))
    )


def read_live_visitors(
    spark: SparkSession, checkpoint: str, idle_ms: int = IDLE_MS
) -> DataFrame:
    """Return the estimated visitor count for each active key of :func:`start_live_visitors`."""
    lifetimes, max_arrival = _read_state(_SKETCHES, spark, checkpoint, idle_ms)
    active_df = lifetimes.filter(col("last_arrival") + idle_ms >= max_arrival)
    return active_df.select(*PRODUCT_HOUR_KEYS, "last_arrival", estimate())


def _start_view(
    lifetimes: DataFrame,
    checkpoint: str,
    trigger: Trigger,
    view: str,
    read_view: Callable[..., DataFrame],
) -> LiveViews:
    spark = lifetimes.sparkSession
    query = start_query(
        spark, lifetimes.writeStream.format("noop"), checkpoint, trigger
    )
    return LiveViews(spark, query, lambda: {view: read_view(spark, checkpoint)})


def start_live_visitors(
    arrivals: Arrivals,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    idle_ms: int = IDLE_MS,
) -> LiveViews:
    """Maintain a visitor sketch per active key, exposed through the ``VisitorsByProduct`` view."""
    lifetimes = _aggregate_with_idle_timeout(_SKETCHES, arrivals, idle_ms)
    read_view = partial(read_live_visitors, idle_ms=idle_ms)
    return _start_view(lifetimes, checkpoint, trigger, VISITORS_VIEW, read_view)


def read_snapshot_window(
    spark: SparkSession,
    checkpoint: str,
    view: str = ACTIVITY_VIEW,
    idle_ms: int = IDLE_MS,
    window_ms: int = SNAPSHOT_WINDOW_MS,
) -> DataFrame:
    """Return the value and time of each key's latest snapshot within the window."""

    def floor_to_snapshot_time(timestamp: Column) -> Column:
        return time_slot_index(timestamp, BATCH_INTERVAL_MS) * BATCH_INTERVAL_MS

    totals = _TOTALS_BY_VIEW[view]
    lifetimes, max_arrival = _read_state(totals, spark, checkpoint, idle_ms)
    last_active_snapshot = floor_to_snapshot_time(col("last_arrival") + idle_ms)
    snapshots = (
        lifetimes.withColumn("newest", max_arrival)
        .withColumn(
            "window_end", floor_to_snapshot_time(col("newest")) + BATCH_INTERVAL_MS
        )
        .withColumn("snapshot_time", least(last_active_snapshot, "window_end"))
        .filter(col("snapshot_time") > col("window_end") - window_ms)
        .select(*PRODUCT_HOUR_KEYS, *totals.figures(), "snapshot_time")
    )
    return newest_per_key(snapshots, "snapshot_time")


def start_snapshot_window(
    arrivals: Arrivals,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    view: str = ACTIVITY_VIEW,
    idle_ms: int = IDLE_MS,
    window_ms: int = SNAPSHOT_WINDOW_MS,
) -> LiveViews:
    """Expose each key's latest value across recent state snapshots through ``view``.

    Use ``ActivityByProduct`` for action counts or ``VisitorsByProduct`` for visitor counts.

    Logically, all active keys are snapshotted every four seconds, but no snapshot is stored: a key's
    value does not change after its last click, so it is enough to retain an expired key in state for
    the length of the window. Evicting the key then discards its last snapshot.
    """
    lifetimes = _aggregate_with_idle_timeout(
        _TOTALS_BY_VIEW[view], arrivals, idle_ms, linger_ms=window_ms
    )
    read_view = partial(
        read_snapshot_window, view=view, idle_ms=idle_ms, window_ms=window_ms
    )
    return _start_view(lifetimes, checkpoint, trigger, view, read_view)
