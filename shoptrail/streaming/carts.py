"""Abandoned cart detection: cart additions with no matching purchase within a timeout.

A stream-stream join would compare every addition of a high-volume visitor with all their purchases.
Instead, purchases are aggregated to two timestamps per visitor, product and slot of ``timeout_ms``:
an addition is matched by the last purchase in its own slot or the first one in the next. Each
addition is buffered in state, keyed by its message position, and emitted with that purchase summary
once the whole slot is final. A batch therefore needs only the rows emitted in it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.actions import ADD_TO_CART, PURCHASE, action_is
from shoptrail.functions.times import HOUR_MS, truncate_to_day
from shoptrail.schemas import CLICK_FIELDS, POSITION_KEYS, POSITION_SCHEMA
from shoptrail.sources.tables import Table
from shoptrail.sources.workspace import cached
from shoptrail.streaming.archiving import BatchAppender
from shoptrail.streaming.arrivals import Arrivals
from shoptrail.streaming.clocks import (
    CLOCK_TOLERANCE_MS,
    WINDOW_SCHEMA,
    is_timely,
    on_arrival_clock,
    window_until,
)
from shoptrail.streaming.runtime import (
    DEFAULT_TRIGGER,
    Trigger,
    for_each_batch,
    read_session_state,
    start_query,
)

CART_TIMEOUT_MS = HOUR_MS

_SLOT_KEYS = ["visitor", "product", "slot_start"]
_STATE_SCHEMA = (
    f"visitor string, product string, slot_start bigint, {POSITION_SCHEMA}, cart_time bigint, "
    f"{WINDOW_SCHEMA}, last_purchase bigint, next_purchase bigint, read_until bigint"
)


def abandoned_carts_table(spark: SparkSession, path: str) -> Table:
    """Return the output table of :func:`start_abandoned_carts`, partitioned by add-to-cart day."""
    schema = f"{POSITION_SCHEMA}, visitor string, product string, cart_time bigint, timestamp_day bigint"
    return Table(spark, path, schema, ["timestamp_day"])


def _buffer_until_watermark(arrivals: Arrivals, timeout_ms: int) -> DataFrame:
    """Buffer additions and purchase summaries (null ``cart_time``) until their slot is final.

    All other messages are grouped under one extra key with a null visitor, to track stream time.
    """
    event_time = col("adjusted_timestamp")
    slot = col("slot_start")
    is_cart = action_is(ADD_TO_CART)
    is_purchase = action_is(PURCHASE)
    has_keys = isnotnull("visitor") & isnotnull("product")
    is_relevant = is_timely() & (is_cart | is_purchase) & has_keys
    # Stagger slot boundaries by visitor to spread slot expiry evenly across batches.
    event_slot = event_time - pmod(event_time - F.hash("visitor"), timeout_ms)
    purchase_slots = when(is_purchase, array(event_slot, event_slot - timeout_ms))
    close_time = coalesce(slot, "arrival") + 2 * timeout_ms + CLOCK_TOLERANCE_MS
    return (
        on_arrival_clock(arrivals)
        .withColumns({name: when(is_relevant, col(name)) for name in CLICK_FIELDS})
        .withColumns({name: when(is_cart, col(name)) for name in POSITION_KEYS})
        .withColumn("cart_time", when(is_cart, event_time))
        .withColumn("slot_start", explode(purchase_slots.otherwise(array(event_slot))))
        .groupBy(*_SLOT_KEYS, *POSITION_KEYS, "cart_time", window_until(close_time))
        .agg(
            F.max(when(is_purchase & (slot == event_slot), event_time)).alias(
                "last_purchase"
            ),
            F.min(when(slot != event_slot, event_time)).alias("next_purchase"),
            F.max(col("arrival") - arrivals.grace_ms).alias("read_until"),
        )
    )


def _find_unpurchased_additions(buffered_df: DataFrame, timeout_ms: int) -> DataFrame:
    cart_time = col("cart_time")
    additions = buffered_df.filter(cart_time.isNotNull()).select(
        *_SLOT_KEYS, *POSITION_KEYS, cart_time
    )
    purchases = buffered_df.filter(cart_time.isNull()).select(
        *_SLOT_KEYS, "last_purchase", "next_purchase"
    )
    is_purchased = (col("last_purchase") >= cart_time) | (
        col("next_purchase") <= cart_time + timeout_ms
    )
    return (
        additions.join(purchases, _SLOT_KEYS, "left")
        .filter(~coalesce(is_purchased, lit(False)))
        .select(
            *POSITION_KEYS, "visitor", "product", cart_time, truncate_to_day(cart_time)
        )
    )


def start_abandoned_carts(
    arrivals: Arrivals,
    output: Table,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    timeout_ms: int = CART_TIMEOUT_MS,
) -> StreamingQuery:
    """Append on-time cart additions whose visitor did not buy the product within ``timeout_ms``.

    Abandonment is final once the allowed lateness for a purchase has also passed. From then on,
    :func:`read_abandoned_carts` returns the addition; it reaches the table within ``timeout_ms``.
    """
    appender = BatchAppender(output, POSITION_KEYS)

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            if batch_df.count():
                appender.append(_find_unpurchased_additions(batch_df, timeout_ms))

    writer = for_each_batch(_buffer_until_watermark(arrivals, timeout_ms), write_batch)
    return start_query(output.spark, writer, checkpoint, trigger)


def read_abandoned_carts(
    output: Table, checkpoint: str, timeout_ms: int = CART_TIMEOUT_MS
) -> DataFrame:
    """Return all additions confirmed as abandoned, including those still buffered in state."""
    buffered_df = read_session_state(output.spark, checkpoint, _STATE_SCHEMA)
    purchase_deadline = col("cart_time") + timeout_ms + CLOCK_TOLERANCE_MS
    is_final = purchase_deadline < buffered_df.agg(F.max("read_until")).scalar()
    # Deduplicate: a batch is appended before it commits, so rows are briefly in both state and table.
    return (
        _find_unpurchased_additions(buffered_df, timeout_ms)
        .filter(is_final)
        .union(output.read())
        .distinct()
    )
