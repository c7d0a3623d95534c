"""Streaming sessionization of clicks into visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, session_window
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.actions import PURCHASE, action_count_aggs
from shoptrail.functions.times import truncate_to_day
from shoptrail.operators.sessions import SESSION_GAP_MS
from shoptrail.sources.tables import Table
from shoptrail.streaming.arrivals import Arrivals
from shoptrail.streaming.clocks import WINDOW_SCHEMA, duration, on_click_clock
from shoptrail.streaming.runtime import (
    DEFAULT_TRIGGER,
    Trigger,
    read_session_state,
    start_query,
)

_VISIT_METRICS_SCHEMA = "session_start bigint, session_end bigint, click_count bigint, purchase_count bigint"


def finished_visits_table(spark: SparkSession, path: str) -> Table:
    """Return the output table of :func:`start_visits`, partitioned by visit start day."""
    schema = f"visitor string, {_VISIT_METRICS_SCHEMA}, timestamp_day bigint"
    return Table(spark, path, schema, ["timestamp_day"])


def start_visits(
    arrivals: Arrivals,
    output: Table,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    gap_ms: int = SESSION_GAP_MS,
) -> StreamingQuery:
    """Sessionize on-time clicks into visits and append each visit once the watermark closes it.

    An out-of-order click that bridges two visits merges them.
    """
    visits = (
        on_click_clock(arrivals)
        .filter(col("visitor").isNotNull())
        .groupBy("visitor", session_window("clock", duration(gap_ms)))
        .agg(
            F.min("adjusted_timestamp").alias("session_start"),
            F.max("adjusted_timestamp").alias("session_end"),
            count("*").alias("click_count"),
            *action_count_aggs([PURCHASE]),
        )
    )
    writer = output.stream_writer(visits.select("*", truncate_to_day("session_start")))
    return start_query(output.spark, writer, checkpoint, trigger)


def read_visits(output: Table, checkpoint: str) -> DataFrame:
    """Return all visits so far: finished ones from the table and open ones from the state store."""
    finished_df = output.read().drop("timestamp_day")
    state_schema = f"visitor string, {WINDOW_SCHEMA}, {_VISIT_METRICS_SCHEMA}"
    return finished_df.union(
        read_session_state(output.spark, checkpoint, state_schema).select(
            *finished_df.columns
        )
    )
