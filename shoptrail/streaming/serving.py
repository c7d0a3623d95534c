"""Streaming jobs that maintain serving tables for readers outside the streaming application."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, unix_millis
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.actions import PAGE_VIEW, action_is, views_per_purchase
from shoptrail.functions.times import HOUR_MS, MINUTE_MS, truncate_to_day
from shoptrail.operators.ingest import decode_clicks
from shoptrail.operators.merges import upsert
from shoptrail.operators.metrics import count_actions
from shoptrail.operators.products import TOP_PRODUCTS
from shoptrail.operators.skew import top_n_per_key
from shoptrail.schemas import (
    CLICK_TEXT_FIELDS,
    CLICKS_VIEW,
    HOURLY_COUNTS_SCHEMA,
    PRODUCT_HOUR_KEYS,
)
from shoptrail.sources.rewrites import DeleteCallback
from shoptrail.sources.tables import Table
from shoptrail.streaming.arrivals import Arrivals
from shoptrail.streaming.clocks import duration, on_click_clock
from shoptrail.streaming.runtime import (
    DEFAULT_TRIGGER,
    Trigger,
    for_each_batch,
    start_query,
)

TREND_WINDOW_MS = HOUR_MS
TREND_SLIDE_MS = 10 * MINUTE_MS


def register_activity_view(messages: DataFrame) -> DataFrame:
    """Register the cleaned stream as the ``activity`` view. SQL queries on it return streams."""
    activity = decode_clicks(messages).select("timestamp_hour", *CLICK_TEXT_FIELDS)
    activity.createOrReplaceTempView(CLICKS_VIEW)
    return messages.sparkSession.table(CLICKS_VIEW)


def running_counts_table(
    spark: SparkSession, path: str, discard: DeleteCallback | None = None
) -> Table:
    """Return the output table of :func:`start_upserting_counts`."""
    schema = f"{HOURLY_COUNTS_SCHEMA}, under_exposed bigint"
    return Table(spark, path, schema, ["timestamp_hour"], discard)


def start_upsert_stream(
    totals: DataFrame,
    keys: Sequence[str],
    output: Table,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Upsert each batch's updated rows from a streaming aggregate into ``output`` by ``keys``.

    Batches contain totals rather than increments, so the write is idempotent.
    """

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        output.merge(batch_df, partial(upsert, keys=keys))

    writer = for_each_batch(totals, write_batch).outputMode("update")
    return start_query(output.spark, writer, checkpoint, trigger)


def start_upserting_counts(
    messages: DataFrame,
    output: Table,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Maintain running counts and the under-exposure ratio per product and hour. No key expires."""
    counts = count_actions(register_activity_view(messages)).select(
        "*", views_per_purchase()
    )
    return start_upsert_stream(counts, PRODUCT_HOUR_KEYS, output, checkpoint, trigger)


def trending_table(
    spark: SparkSession, path: str, discard: DeleteCallback | None = None
) -> Table:
    """Return the output table of :func:`start_trending`, partitioned by window start day."""
    schema = (
        "window_start bigint, place int, product string, page_view_count bigint, "
        "timestamp_day bigint"
    )
    return Table(spark, path, schema, ["timestamp_day"], discard)


def start_trending(
    arrivals: Arrivals,
    output: Table,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    places: int = TOP_PRODUCTS,
) -> StreamingQuery:
    """Rank the most viewed products in a one-hour window that slides every ten minutes.

    Counts only increase, so a product can enter the top N only in a batch that updates its count.
    The stored ranking and the updated counts are therefore enough to compute the exact new ranking.
    """

    def rerank(ranking: DataFrame, updates: DataFrame) -> DataFrame:
        candidates = upsert(ranking.drop("place"), updates, ["window_start", "product"])
        order_by = [desc("page_view_count"), "product"]
        return top_n_per_key(candidates, ["window_start"], order_by, places)

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        output.merge(batch_df, rerank)

    window = F.window("clock", duration(TREND_WINDOW_MS), duration(TREND_SLIDE_MS))
    window_start = unix_millis("window.start")
    view_counts = (
        on_click_clock(arrivals)
        .filter(action_is(PAGE_VIEW) & col("product").isNotNull())
        .groupBy(window, "product")
        .agg(count("*").alias("page_view_count"))
        .select(
            window_start.alias("window_start"),
            "product",
            "page_view_count",
            truncate_to_day(window_start),
        )
    )
    writer = for_each_batch(view_counts, write_batch).outputMode("update")
    return start_query(output.spark, writer, checkpoint, trigger)
