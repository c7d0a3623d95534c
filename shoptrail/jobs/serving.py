"""Serving layer: archive metrics, updated incrementally with newer messages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, lit, when

from shoptrail.functions.actions import COUNT_COLUMNS, action_count_aggs, sum_aggs
from shoptrail.functions.sketches import estimate
from shoptrail.operators.ingest import decode_clicks
from shoptrail.operators.merges import accumulate
from shoptrail.operators.metrics import count_actions
from shoptrail.operators.offsets import max_positions, resume_positions, unread_messages
from shoptrail.operators.reach import merge_sketches, visitor_sketches
from shoptrail.schemas import (
    HOURLY_COUNTS_SCHEMA,
    NEXT_OFFSET_SCHEMA,
    PRODUCT_HOUR_KEYS,
    PRODUCT_HOUR_SCHEMA,
    TOPIC_PARTITION_KEYS,
)
from shoptrail.sources.rewrites import DeleteCallback
from shoptrail.sources.tables import Table
from shoptrail.sources.workspace import Materialized


class ServingCounts:
    """Exactly-once action counts per product and hour across the batch and speed layers.

    Counts do not record which messages they include, so each merge writes its increment and the
    offsets it covers to a write-ahead log before applying it to the serving table.
    """

    def __init__(
        self, spark: SparkSession, path: str, discard: DeleteCallback | None = None
    ):
        self._counts = Table(
            spark,
            f"{path}/counts",
            f"{HOURLY_COUNTS_SCHEMA}, layer string, change_no int",
            ["timestamp_hour"],
            discard,
        )
        self._log = Table(
            spark,
            f"{path}/increments",
            f"{NEXT_OFFSET_SCHEMA}, {HOURLY_COUNTS_SCHEMA}, change_no int",
            ["change_no"],
        )

    def load_archive(self, archive_df: DataFrame) -> None:
        """Initialize the counts from an archive and record its end offsets."""
        if self._log.last_partition():
            raise ValueError(
                "messages were already merged here; load the archive into a new path"
            )
        counts = count_actions(archive_df)
        self._counts.replace_partitions(
            counts.withColumns({"layer": lit("batch"), "change_no": lit(0)})
        )
        null_columns = {name: lit(None) for name in counts.columns}
        self._log.replace_partitions(
            resume_positions(archive_df).withColumns(
                {**null_columns, "change_no": lit(0)}
            )
        )

    def merge_messages(self, messages: DataFrame) -> None:
        """Merge the clicks not already covered by the archive or a previous merge."""
        last_change_no = self._log.last_partition()
        if last_change_no:
            # Replay the last log entry in case its merge was interrupted; otherwise a no-op.
            self._apply(last_change_no)
        with Materialized(max_positions(self._log.read())) as next_offsets:
            increment = (
                decode_clicks(unread_messages(messages, next_offsets.lookup))
                .groupBy(*TOPIC_PARTITION_KEYS, *PRODUCT_HOUR_KEYS)
                .agg(
                    (F.max("msg_offset") + 1).alias("next_offset"), *action_count_aggs()
                )
            )
            self._log.replace_partitions(
                increment.withColumn("change_no", lit(last_change_no + 1))
            )
        self._apply(last_change_no + 1)

    def read(self) -> DataFrame:
        """Return the counts with their source ``layer``: ``batch``, ``speed`` or ``both``."""
        return self._counts.read().select(*PRODUCT_HOUR_KEYS, *COUNT_COLUMNS, "layer")

    def _apply(self, change_no: int) -> None:
        increment = (
            self._log.read_partitions([change_no])
            .groupBy(*PRODUCT_HOUR_KEYS)
            .agg(*sum_aggs())
        )
        layer = (
            when(every(col("layer") == "batch"), "batch")
            .when(every(col("layer") == "speed"), "speed")
            .otherwise("both")
        )
        aggregates = [*sum_aggs(), layer.alias("layer")]
        self._counts.merge(
            increment.withColumn("layer", lit("speed")),
            partial(
                accumulate,
                keys=PRODUCT_HOUR_KEYS,
                aggregates=aggregates,
                change_no=change_no,
            ),
        )


class VisitorSketches:
    """Persisted visitor sketches per product and hour, for estimating reach without raw clicks.

    Sketches ignore duplicate visitors, so overlapping or replayed input is safe.
    """

    def __init__(
        self, spark: SparkSession, path: str, discard: DeleteCallback | None = None
    ):
        schema = f"{PRODUCT_HOUR_SCHEMA}, sketch binary"
        self.table = Table(spark, path, schema, ["timestamp_hour"], discard)

    def add(self, activity: DataFrame) -> None:
        """Merge the visitors in ``activity`` into the sketches for the affected hours."""
        self.table.merge(
            visitor_sketches(activity),
            lambda existing_df, new_df: merge_sketches(existing_df.unionByName(new_df)),
        )

    def estimates(self) -> DataFrame:
        """The estimated ``unique_visitors`` per product and hour."""
        return self.table.read().select(*PRODUCT_HOUR_KEYS, estimate())
