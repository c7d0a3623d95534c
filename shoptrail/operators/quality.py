"""Data quality reports for clicks and the metrics derived from them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    try_subtract,
    when,
)

from shoptrail.functions.actions import ACTIONS, action_is, sum_aggs
from shoptrail.functions.sketches import estimate, merged, sketch_of
from shoptrail.functions.times import arrival_ms, truncate_to_day
from shoptrail.operators.sessions import (
    assign_session_numbers,
    aggregate_time_slots,
    time_span_aggregates,
)
from shoptrail.schemas import (
    CLICK_FIELDS,
    INTERNAL_REFERRER,
    PRODUCT_HOUR_KEYS,
    TOPIC_PARTITION_KEYS,
)

DELAY_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}

# Reported in place of a delay that overflows a 64-bit integer.
MAX_DELAY_MS = (1 << 63) - 1

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000


def count_daily_quality_issues(
    clicks: DataFrame, listed_products: DataFrame, known_referrers: DataFrame
) -> DataFrame:
    """Count clicks failing each quality check, and duplicate (``resent``) clicks, per day."""

    def build_lookup(reference_df: DataFrame, column: str) -> DataFrame:
        return (
            reference_df.select(column)
            .distinct()
            .withColumn(f"{column}_is_listed", lit(True))
        )

    def is_non_empty(column: str):
        return coalesce(col(column) != "", lit(False))

    is_internal = col("referrer").eqNullSafe(INTERNAL_REFERRER)
    issue_conditions = {
        "missing_visitor": ~is_non_empty("visitor"),
        "unknown_action": ~coalesce(action_is(*ACTIONS), lit(False)),
        "unlisted_product": isnull("product_is_listed"),
        "unlisted_referrer": isnull("referrer_is_listed"),
        "wrong_prev_page": is_internal != is_non_empty("prev_page"),
    }
    copies = col("copies")
    return (
        clicks.groupBy(*CLICK_FIELDS)
        .agg(count("*").alias("copies"))
        .join(build_lookup(listed_products, "product"), "product", "left")
        .join(build_lookup(known_referrers, "referrer"), "referrer", "left")
        .groupBy(truncate_to_day())
        .agg(
            F.sum(copies).alias("click_count"),
            *(
                F.sum(copies * condition.cast("int")).alias(name)
                for name, condition in issue_conditions.items()
            ),
            F.sum(copies - 1).alias("resent"),
        )
    )


def arrival_delays(clicks: DataFrame, timeout_ms: int) -> DataFrame:
    """Compute event-to-arrival delay quantiles of decoded clicks per topic partition."""
    delay = coalesce(
        try_subtract(arrival_ms(), "adjusted_timestamp"), lit(MAX_DELAY_MS)
    )
    quantiles = percentile_approx(
        delay, list(DELAY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return clicks.groupBy(*TOPIC_PARTITION_KEYS).agg(
        count("*").alias("click_count"),
        count_if(delay > timeout_ms).alias("beyond_timeout"),
        *(quantiles[index].alias(name) for index, name in enumerate(DELAY_QUANTILES)),
    )


def reconcile_layers(clicks: DataFrame, idle_ms: int) -> DataFrame:
    """Compare exact batch metrics with simulated speed layer state, per product and hour.

    The speed layer approximates visitors and evicts keys that are idle for more than ``idle_ms``.
    The decoded ``clicks`` are scanned once, and both windows see at most one row per time slot.
    """
    per_visitor = aggregate_time_slots(
        clicks.select(*PRODUCT_HOUR_KEYS, "visitor", arrival_ms()),
        [*PRODUCT_HOUR_KEYS, "visitor"],
        "arrival",
        idle_ms,
        count("*").alias("clicks"),
    )
    first_slot = F.min("slot").over(Window.partitionBy(*PRODUCT_HOUR_KEYS, "visitor"))
    slots = (
        per_visitor.withColumn(
            "is_new", isnotnull("visitor") & (col("slot") == first_slot)
        )
        .groupBy(*PRODUCT_HOUR_KEYS, "slot")
        .agg(
            *time_span_aggregates(),
            *sum_aggs(["clicks"]),
            count_if("is_new").alias("new_visitors"),
            sketch_of("visitor").alias("sketch"),
        )
    )
    last_session_no = F.max("session_no").over(Window.partitionBy(*PRODUCT_HOUR_KEYS))
    is_retained = col("remembered")
    return (
        assign_session_numbers(slots, PRODUCT_HOUR_KEYS, idle_ms)
        .withColumn("remembered", col("session_no") == last_session_no)
        .groupBy(*PRODUCT_HOUR_KEYS)
        .agg(
            F.sum("clicks").alias("batch_clicks"),
            F.sum(when(is_retained, col("clicks"))).alias("speed_clicks"),
            F.sum("new_visitors").alias("batch_visitors"),
            estimate(merged(when(is_retained, col("sketch")))).alias("speed_visitors"),
            (F.max("session_no") - 1).alias("state_resets"),
        )
    )
