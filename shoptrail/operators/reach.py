"""Unique visitor counts (reach) over hourly, daily and weekly windows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    grouping,
    inline,
    lead,
    least,
    lit,
    struct,
    when,
)

from shoptrail.functions.actions import PURCHASE, action_is
from shoptrail.functions.sketches import estimate, merged, sketch_of
from shoptrail.functions.times import DAY_MS, HOUR_MS, truncate_to_day, int_div
from shoptrail.operators.metrics import LOOK_BACK_HOURS
from shoptrail.schemas import PRODUCT_HOUR_KEYS


def visitor_sketches(
    activity: DataFrame, keys: Sequence[Column | str] = PRODUCT_HOUR_KEYS
) -> DataFrame:
    """Build one mergeable visitor ``sketch`` per key."""
    return activity.groupBy(*keys).agg(sketch_of("visitor").alias("sketch"))


def merge_sketches(
    sketches: DataFrame, keys: Sequence[Column | str] = PRODUCT_HOUR_KEYS
) -> DataFrame:
    """Merge visitor sketches into one ``sketch`` per key."""
    return sketches.groupBy(*keys).agg(merged().alias("sketch"))


def daily_reach(hourly_sketches: DataFrame) -> DataFrame:
    """Estimate daily unique visitors for each ``scope``: ``product`` and the whole ``shop``."""
    group_cols = ("timestamp_day", "product")
    scope = when(grouping("product") == 0, "product").otherwise("shop")
    return (
        hourly_sketches.select("product", truncate_to_day("timestamp_hour"), "sketch")
        .groupingSets([group_cols, group_cols[:1]], *group_cols)
        .agg(scope.alias("scope"), estimate(merged()))
        .select("scope", "product", "timestamp_day", "unique_visitors")
    )


def weekly_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate each product's unique visitors per day and over a trailing seven-day window."""
    product_window = Window.partitionBy("product").orderBy(
        int_div("timestamp_day", DAY_MS)
    )
    return daily_sketches.select(
        "product",
        "timestamp_day",
        estimate().alias("day_visitors"),
        estimate(merged().over(product_window.rangeBetween(-6, 0))).alias(
            "week_visitors"
        ),
    )


def trailing_reach(
    activity: DataFrame, look_back_hours: int = LOOK_BACK_HOURS
) -> DataFrame:
    """Count exact unique visitors and purchases per product over each active hour and its look-back.

    To avoid duplicating rows into every overlapping window, each (product, visitor, hour) emits
    deltas when it enters the sliding window and when it expires or is superseded by the visitor's
    next hour. A running sum of the deltas per product then gives the totals for all windows.
    """
    hour = col("hour")
    purchases = col("purchases")
    has_visitor = col("visitor").isNotNull().cast("int")
    expiry_hour = hour + look_back_hours + 1

    def build_delta(
        delta_hour: Column,
        visitor_delta: Column | int,
        purchase_delta: Column | int,
        active: bool,
    ) -> Column:
        return struct(
            delta_hour.alias("hour"),
            lit(visitor_delta).alias("visitors"),
            lit(purchase_delta).cast("bigint").alias("purchases"),
            lit(active).alias("active"),
        )

    deltas = array(
        build_delta(hour, has_visitor, purchases, active=True),
        build_delta(least(expiry_hour, "next_hour"), -has_visitor, 0, active=False),
        build_delta(expiry_hour, 0, -purchases, active=False),
    )
    visitor_window = Window.partitionBy("product", "visitor").orderBy("hour")
    cumulative_window = Window.partitionBy("product").orderBy("hour")
    return (
        activity.groupBy(
            "product", "visitor", int_div("timestamp_hour", HOUR_MS).alias("hour")
        )
        .agg(count_if(action_is(PURCHASE)).alias("purchases"))
        .withColumn("next_hour", lead("hour").over(visitor_window))
        .select("product", inline(deltas))
        .groupBy("product", "hour")
        .agg(
            F.sum("visitors").alias("visitors"),
            F.sum("purchases").alias("purchases"),
            bool_or("active").alias("active"),
        )
        .select(
            "product",
            "hour",
            "active",
            F.sum("visitors").over(cumulative_window).alias("unique_visitors"),
            F.sum("purchases").over(cumulative_window).alias("purchase_count"),
        )
        .filter("active")
        .withColumn("timestamp_hour", hour * HOUR_MS)
        .select(*PRODUCT_HOUR_KEYS, "unique_visitors", "purchase_count")
    )
