"""Crawler detection, cohort retention and visitor profiles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct, when

from shoptrail.functions.actions import COUNT_COLUMNS, action_count_aggs, sum_aggs
from shoptrail.functions.times import (
    DAY_MS,
    MINUTE_MS,
    truncate_time,
    truncate_to_hour,
    int_div,
)
from shoptrail.operators.skew import sort_aggregate

MAX_HUMAN_CLICKS_PER_MINUTE = 20


def find_crawlers(
    clicks: DataFrame, max_clicks_per_minute: int = MAX_HUMAN_CLICKS_PER_MINUTE
) -> DataFrame:
    """Return visitors who exceed ``max_clicks_per_minute`` in any minute, with their ``peak_clicks``."""
    return (
        clicks.filter(col("visitor").isNotNull())
        .groupBy("visitor", truncate_time("adjusted_timestamp", MINUTE_MS))
        .count()
        .filter(col("count") > max_clicks_per_minute)
        .groupBy("visitor")
        .agg(F.max("count").alias("peak_clicks"), count("*").alias("fast_minutes"))
    )


def count_human_actions(clicks: DataFrame, crawlers: DataFrame) -> DataFrame:
    """Count non-crawler actions per product and hour, reporting crawler clicks separately."""
    return (
        clicks.join(
            crawlers.select("visitor", lit(True).alias("crawls")), "visitor", "left"
        )
        .withColumn("action", when(isnull("crawls"), col("action")))
        .groupBy("product", truncate_to_hour())
        .agg(*action_count_aggs(), count("crawls").alias("crawler_clicks"))
    )


def retention_by_cohort(clicks: DataFrame) -> DataFrame:
    """Compute daily retention for each cohort of visitors first seen on the same day.

    In both windows, each partition has at most one row per day.
    """
    first_day = F.min("day").over(Window.partitionBy("visitor"))
    # Every member is active on the cohort's first day, so the daily maximum is the cohort size.
    cohort_size = F.max("active_visitors").over(Window.partitionBy("cohort_day"))
    return (
        clicks.filter(col("visitor").isNotNull())
        .select("visitor", int_div("adjusted_timestamp", DAY_MS).alias("day"))
        .distinct()
        .withColumn("first_day", first_day)
        .groupBy(
            (col("first_day") * DAY_MS).alias("cohort_day"),
            (col("day") - col("first_day")).alias("days_since"),
        )
        .agg(count("*").alias("active_visitors"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_visitors") / col("cohort_size"))
    )


def _latest_product_aggregates(time_col: str, product_col: str) -> list[Column]:
    latest = F.max(when(isnotnull(product_col), struct(time_col, product_col)))
    return [
        latest[product_col].alias("last_product"),
        latest[time_col].alias("last_product_time"),
    ]


def build_profiles(clicks: DataFrame) -> DataFrame:
    """Build one profile per visitor with first and last click times, counts and latest product."""
    return sort_aggregate(
        clicks.filter(col("visitor").isNotNull()),
        ["visitor"],
        F.min("adjusted_timestamp").alias("first_seen"),
        F.max("adjusted_timestamp").alias("last_seen"),
        count("*").alias("click_count"),
        *action_count_aggs(),
        *_latest_product_aggregates("adjusted_timestamp", "product"),
    )


def merge_profiles(partial_profiles: DataFrame) -> DataFrame:
    """Merge :func:`build_profiles` outputs into one profile per visitor, regardless of input order."""
    return sort_aggregate(
        partial_profiles,
        ["visitor"],
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *sum_aggs(["click_count", *COUNT_COLUMNS]),
        *_latest_product_aggregates("last_product_time", "last_product"),
    )
