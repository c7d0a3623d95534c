"""Finalized, write-once hourly counts, with late clicks stored in a separate table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.actions import COUNT_COLUMNS, action_count_aggs, sum_aggs
from shoptrail.functions.times import DAY_MS, HOUR_MS, arrival_ms, truncate_to_day
from shoptrail.operators.ingest import decode_clicks
from shoptrail.schemas import (
    CLICK_SCHEMA,
    HOURLY_COUNTS_SCHEMA,
    POSITION_SCHEMA,
    PRODUCT_HOUR_KEYS,
)
from shoptrail.sources.tables import Table
from shoptrail.streaming.arrivals import Arrivals
from shoptrail.streaming.clocks import on_arrival_clock, window_until
from shoptrail.streaming.runtime import DEFAULT_TRIGGER, Trigger, start_query

ALLOWED_LATENESS_MS = 2 * HOUR_MS

# Cap the delay for far-future hours, which would otherwise overflow a timestamp.
_MAX_WATERMARK_DELAY_MS = 10_000 * 365 * DAY_MS


class ClosedHours:
    """Hourly counts, finalized once a message arrives at least ``lateness_ms`` after the hour ends."""

    def __init__(
        self, spark: SparkSession, path: str, lateness_ms: int = ALLOWED_LATENESS_MS
    ):
        late_schema = f"{POSITION_SCHEMA}, {CLICK_SCHEMA}, timestamp_hour bigint, timestamp_day bigint"
        self.counts = Table(
            spark, f"{path}/counts", HOURLY_COUNTS_SCHEMA, ["timestamp_hour"]
        )
        self.late_clicks = Table(
            spark, f"{path}/late_clicks", late_schema, ["timestamp_day"]
        )
        self._open_ms = HOUR_MS + lateness_ms

    def start(
        self, arrivals: Arrivals, checkpoint: str, trigger: Trigger = DEFAULT_TRIGGER
    ) -> list[StreamingQuery]:
        """Start one query that appends finalized counts and one that appends late clicks."""
        hour = col("timestamp_hour")
        is_late = arrival_ms() - self._open_ms >= hour
        close_time = least(hour, arrival_ms() + _MAX_WATERMARK_DELAY_MS) + self._open_ms
        final_counts = (
            on_arrival_clock(arrivals)
            .filter(~is_late)
            .groupBy(*PRODUCT_HOUR_KEYS, window_until(close_time))
            .agg(*action_count_aggs())
            .repartition(hour)
        )
        late_clicks = (
            decode_clicks(arrivals.stream())
            .filter(is_late)
            .select("*", truncate_to_day(arrival_ms()))
        )
        writers = {
            "counts": self.counts.stream_writer(final_counts),
            "late_clicks": self.late_clicks.stream_writer(late_clicks),
        }
        return [
            start_query(self.counts.spark, writer, f"{checkpoint}/{name}", trigger)
            for name, writer in writers.items()
        ]

    def read(self) -> DataFrame:
        """Return the finalized hourly counts and the number of ``late_clicks`` they exclude."""
        late_clicks = self.late_clicks.read().select(
            *PRODUCT_HOUR_KEYS, lit(1).alias("late_clicks")
        )
        metric_cols = [*COUNT_COLUMNS, "late_clicks"]
        combined_df = (
            self.counts.read()
            .unionByName(late_clicks, allowMissingColumns=True)
            .fillna(0, metric_cols)
        )
        return combined_df.groupBy(*PRODUCT_HOUR_KEYS).agg(*sum_aggs(metric_cols))
