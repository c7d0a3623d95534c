"""Sessionization: split a visitor's clicks wherever inactivity exceeds the session gap.

A crawler's clicks would not fit in one task, so they are never sorted as a whole. They are
pre-aggregated per time slot, and the per-visitor window runs only over those summaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    nullif,
    row_number,
    struct,
    when,
)

from shoptrail.functions.actions import (
    COUNT_COLUMNS,
    PURCHASE,
    action_count_aggs,
    action_flags,
    sum_aggs,
)
from shoptrail.functions.times import MINUTE_MS, gap_exceeds, time_slot_index
from shoptrail.operators.skew import (
    sort_aggregate,
    repartition_by_key,
    skew_join,
    mark_hot_keys,
)

SESSION_GAP_MS = 30 * MINUTE_MS
TOP_PATHS = 100


def aggregate_time_slots(
    df: DataFrame, keys: Sequence[str], time_col: str, gap_ms: int, *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key and ``slot``, including its ``first_time`` and ``last_time``.

    The slot width equals the session gap, so a slot never spans two sessions.
    """
    slot = time_slot_index(time_col, gap_ms).alias("slot")
    span_aggs = (
        F.min(time_col).alias("first_time"),
        F.max(time_col).alias("last_time"),
    )
    return sort_aggregate(df, [*keys, slot], *span_aggs, *aggregates)


def time_span_aggregates() -> list[Column]:
    """Return aggregates for the overall ``first_time`` and ``last_time`` of a group of summaries."""
    return [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    ]


def assign_session_numbers(
    summaries: DataFrame, keys: Sequence[str], gap_ms: int
) -> DataFrame:
    """Add a 1-based ``session_no`` per key. Each summary must lie within a single session."""
    key_window = Window.partitionBy(*keys).orderBy("first_time")
    previous_end = F.max("last_time").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        summaries.withColumn("_opens", gap_exceeds(previous_end, "first_time", gap_ms))
        .withColumn("session_no", count_if("_opens").over(key_window))
        .drop("_opens")
    )


def _assign_visitor_session_numbers(
    summaries: DataFrame, gap_ms: int, click_count: int
) -> DataFrame:
    """Apply :func:`assign_session_numbers` per visitor, scaling the partition count with clicks."""
    return assign_session_numbers(
        repartition_by_key(summaries, "visitor", click_count), ["visitor"], gap_ms
    )


def _drop_null_visitors(clicks: DataFrame) -> DataFrame:
    return clicks.filter(col("visitor").isNotNull())


def _with_time_span(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumns({"first_time": col(time_col), "last_time": col(time_col)})


def _split_hot_visitors(clicks: DataFrame) -> tuple[DataFrame, DataFrame]:
    with_hot_flag = mark_hot_keys(_drop_null_visitors(clicks), "visitor")
    return with_hot_flag.filter("NOT is_hot").drop("is_hot"), with_hot_flag.filter(
        "is_hot"
    ).drop("is_hot")


def _aggregate_session_metrics(sessionized: DataFrame) -> DataFrame:
    return (
        sessionized.groupBy("visitor", "session_no")
        .agg(
            F.min("first_time").alias("session_start"),
            F.max("last_time").alias("session_end"),
            *sum_aggs(["click_count", *COUNT_COLUMNS]),
            count_distinct("product").alias("product_count"),
        )
        .drop("session_no")
    )


def _sessionize_regular_visitors(
    clicks: DataFrame, gap_ms: int, click_count: int
) -> DataFrame:
    summaries = _with_time_span(clicks, "adjusted_timestamp")
    sessionized = _assign_visitor_session_numbers(summaries, gap_ms, click_count)
    return _aggregate_session_metrics(
        sessionized.withColumns({"click_count": lit(1), **action_flags()})
    )


def _sessionize_hot_visitors(clicks: DataFrame, gap_ms: int) -> DataFrame:
    time_col = "adjusted_timestamp"
    count_aggs = (count("*").alias("click_count"), *action_count_aggs())
    product_slots = aggregate_time_slots(
        clicks, ["visitor", "product"], time_col, gap_ms, *count_aggs
    )
    slots = assign_session_numbers(
        aggregate_time_slots(clicks, ["visitor"], time_col, gap_ms), ["visitor"], gap_ms
    )
    session_lookup = slots.select("visitor", "slot", "session_no")
    return _aggregate_session_metrics(
        skew_join(product_slots, session_lookup, ["visitor", "slot"])
    )


def sessionize(clicks: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Return one row per session with its start, end, action counts and distinct product count.

    Regular visitors' clicks are shuffled once. Hot visitors' clicks are pre-aggregated per slot and
    product, then joined to session numbers computed from one summary per slot.
    """
    regular_clicks, hot_clicks = _split_hot_visitors(clicks)
    return _sessionize_regular_visitors(regular_clicks, gap_ms, clicks.count()).union(
        _sessionize_hot_visitors(hot_clicks, gap_ms)
    )


def landing_pages(clicks: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Compute sessions, bounces, converting sessions and bounce rate per landing page.

    If several clicks share a session's first timestamp, the smallest page is the landing page.
    """
    landing_sort_key = struct(
        "adjusted_timestamp", isnull("page").alias("has_no_page"), "page"
    )
    slots = aggregate_time_slots(
        _drop_null_visitors(clicks),
        ["visitor"],
        "adjusted_timestamp",
        gap_ms,
        F.min(landing_sort_key).alias("entry"),
        *action_count_aggs([PURCHASE]),
    )
    return (
        _assign_visitor_session_numbers(slots, gap_ms, clicks.count())
        .groupBy("visitor", "session_no")
        .agg(
            F.min("entry").alias("entry"),
            *time_span_aggregates(),
            *sum_aggs(["purchase_count"]),
        )
        .groupBy(col("entry.page").alias("landing_page"))
        .agg(
            count("*").alias("session_count"),
            count_if(col("first_time") == col("last_time")).alias("bounce_count"),
            count_if(col("purchase_count") > 0).alias("buying_sessions"),
        )
        .withColumn("bounce_rate", col("bounce_count") / col("session_count"))
    )


def _link_pages_within_slots(page_views: DataFrame, slot_ms: int) -> DataFrame:
    """Deduplicate consecutive pages per visitor and slot, and add the pages ``before`` and ``after``.

    Clicks with a null page still extend a session, so they are kept as one final row per slot.
    """
    slot_window = Window.partitionBy("visitor", "slot").orderBy(
        isnull("page"), "time", "page"
    )
    full_slot_window = slot_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        page_views.distinct()
        .withColumn("slot", time_slot_index("time", slot_ms))
        .select(
            "*",
            F.min("time").over(full_slot_window).alias("first_time"),
            F.max("time").over(full_slot_window).alias("last_time"),
            lag("page", default="").over(slot_window).alias("previous"),
        )
        .filter(~col("page").eqNullSafe(col("previous")))
        .withColumns(
            {
                "before": lag("page").over(slot_window),
                "after": lead("page").over(slot_window),
            }
        )
    )


def _link_pages_within_sessions(
    page_views: DataFrame, gap_ms: int, click_count: int
) -> DataFrame:
    """Fill in null ``before`` and ``after`` pages, keeping the last of consecutive duplicates."""
    page, before = col("page"), col("before")
    session_window = Window.partitionBy("visitor", "session_no").orderBy("time", "page")
    previous_distinct_page = last(when(before != page, before), ignorenulls=True).over(
        session_window
    )
    return (
        _assign_visitor_session_numbers(page_views, gap_ms, click_count)
        .filter(page.isNotNull())
        .withColumns(
            {
                "before": coalesce(before, lag(page).over(session_window)),
                "after": coalesce("after", lead(page).over(session_window)),
            }
        )
        .withColumn("before", previous_distinct_page)
        .filter(col("after") != page)
    )


def page_paths(clicks: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Return one row per sequence of three consecutive pages in a session, ignoring reloads.

    Hot visitors' paths are computed per minute. Only the first and last page of each minute are
    unioned with regular visitors' clicks for the per-visitor window, which resolves paths that
    cross minute boundaries.
    """
    page_views = clicks.select(
        "visitor",
        col("adjusted_timestamp").alias("time"),
        nullif("page", lit("")).alias("page"),
    )
    regular_views, hot_views = _split_hot_visitors(page_views)
    regular_spans = _with_time_span(regular_views, "time")
    slot_paths = _link_pages_within_slots(hot_views, min(MINUTE_MS, gap_ms))

    is_complete = isnotnull("before") & isnotnull("after")
    incomplete_paths = regular_spans.unionByName(
        slot_paths.filter(~is_complete), allowMissingColumns=True
    )
    session_paths = _link_pages_within_sessions(
        incomplete_paths, gap_ms, clicks.count()
    )
    return (
        slot_paths.unionByName(session_paths, allowMissingColumns=True)
        .filter(is_complete)
        .selectExpr(
            "before AS first_page", "page AS second_page", "after AS third_page"
        )
    )


def most_common_paths(paths: DataFrame, places: int = TOP_PATHS) -> DataFrame:
    """Rank the paths from :func:`page_paths` by frequency and return the top ``places``."""
    order = (desc("path_count"), *paths.columns)
    path_counts = paths.groupBy(*paths.columns).agg(count("*").alias("path_count"))
    rank = row_number().over(Window.orderBy(*order))
    return path_counts.orderBy(*order).limit(places).select(rank.alias("place"), "*")
