"""Streams with bounded out-of-orderness, the input for jobs driven by message timestamps.

Spark silently drops rows that fall behind a job's watermark. A replay in arrival order has no such
rows. On a live topic one partition can lag behind another, so messages first go through a router
that diverts those a job would drop to a separate table.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, lit

from shoptrail.functions.times import arrival_ms, truncate_to_day
from shoptrail.schemas import MESSAGE_SCHEMA, POSITION_KEYS
from shoptrail.sources.tables import Table
from shoptrail.sources.workspace import cached
from shoptrail.streaming.archiving import BatchAppender
from shoptrail.streaming.handover import Handover
from shoptrail.streaming.runtime import DEFAULT_TRIGGER, Trigger, start_query


@dataclass(frozen=True)
class Arrivals:
    """Messages whose arrival times are at most ``grace_ms`` behind those of any earlier batch.

    Each call to ``stream`` returns the input for one query. Jobs delay results by the grace period.
    """

    stream: Callable[[], DataFrame]
    grace_ms: int


def late_messages_table(spark: SparkSession, path: str) -> Table:
    """Return the late-message table for :class:`LateMessageRouter`, partitioned by arrival day."""
    return Table(
        spark, path, f"{MESSAGE_SCHEMA}, timestamp_day bigint", ["timestamp_day"]
    )


class LateMessageRouter:
    """Runs a ``query`` that turns unordered messages into ``arrivals`` for downstream jobs.

    ``grace_ms`` is the allowed lag between partitions. Each message is either forwarded or appended
    to ``late_messages``, exactly once. The source is read once, regardless of the number of jobs.
    """

    def __init__(
        self,
        messages: DataFrame,
        late_messages: Table,
        checkpoint: str,
        grace_ms: int,
        trigger: Trigger = DEFAULT_TRIGGER,
    ):
        spark = late_messages.spark
        self._set_aside = BatchAppender(late_messages, POSITION_KEYS)
        self._passed = Handover(
            spark, f"{checkpoint}/passed", f"{MESSAGE_SCHEMA}, newest bigint"
        )
        self._newest: int | None = None
        self.arrivals = Arrivals(lambda: self._passed.stream().drop("newest"), grace_ms)
        writer = messages.writeStream.foreachBatch(self._sort_out)
        self.query = start_query(spark, writer, f"{checkpoint}/source", trigger)
        self._passed.tidy_during(self.query)

    def _sort_out(self, batch_df: DataFrame, batch_id: int) -> None:
        """Route one batch. Forwarded rows carry the max arrival time so far for restart recovery."""
        if self._newest is None:
            previous_batches = self._passed.read().filter(col("batch_no") < batch_id)
            (self._newest,) = previous_batches.agg(F.max("newest")).first()
        previous_max = lit(self._newest).cast("bigint")
        is_late = coalesce(
            arrival_ms() < previous_max - self.arrivals.grace_ms, lit(False)
        )
        with cached(batch_df):
            running_max = greatest(F.max(arrival_ms()), previous_max)
            late_count, self._newest = batch_df.agg(
                count_if(is_late), running_max
            ).first()
            if late_count:
                self._set_aside.append(
                    batch_df.filter(is_late).select("*", truncate_to_day(arrival_ms()))
                )
            max_arrival = lit(self._newest).cast("bigint")
            self._passed.add(
                batch_df.filter(~is_late).withColumn("newest", max_arrival), batch_id
            )
