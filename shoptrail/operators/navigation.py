"""Page popularity and page-to-page transition statistics."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, col, count, inline, lit

from shoptrail.functions.times import truncate_to_day
from shoptrail.operators.metrics import exact_visitor_count
from shoptrail.operators.skew import with_group_total
from shoptrail.schemas import INTERNAL_REFERRER

# A frequent-items sketch tracking n items has a count error below (this factor / n) * row count.
_FREQUENT_ITEMS_ERROR_FACTOR = 3.5


def filter_internal_transitions(clicks: DataFrame) -> DataFrame:
    """Keep internal clicks with non-empty ``prev_page`` and ``page``, including self-loops."""
    is_internal = col("referrer") == INTERNAL_REFERRER
    return clicks.filter(is_internal & (col("prev_page") != "") & (col("page") != ""))


def build_page_graph(clicks: DataFrame) -> DataFrame:
    """Build edges from ``source`` to ``target`` page, with the transition count as ``weight``."""
    endpoints = (col("prev_page").alias("source"), col("page").alias("target"))
    return (
        filter_internal_transitions(clicks)
        .groupBy(*endpoints)
        .agg(count("*").alias("weight"))
    )


def compute_transition_stats(clicks: DataFrame) -> DataFrame:
    """Compute the count, unique visitors and probability of each page transition."""
    by_edge = filter_internal_transitions(clicks).groupBy("prev_page", "page")
    edges = by_edge.agg(count("*").alias("move_count"), exact_visitor_count())
    return (
        with_group_total(edges, ["prev_page"], "move_count", "departures")
        .withColumn("probability", col("move_count") / col("departures"))
        .drop("departures")
    )


def find_frequent_pages(
    clicks: DataFrame, min_share: float = 0.01, tolerance: float = 0.001
) -> DataFrame:
    """Find the pages that receive at least ``min_share`` of a day's clicks.

    Each task shuffles only one frequent-items sketch per day, regardless of page cardinality. The
    count error is at most ``tolerance`` of the day's clicks, and no page more than ``tolerance``
    below ``min_share`` is reported.
    """
    max_error = tolerance / 2
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR_FACTOR / max_error)
    max_candidates = math.ceil(1 / (min_share - tolerance))
    top_pages = call_function(
        "approx_top_k", col("page"), lit(max_candidates), lit(max_items_tracked)
    )
    return (
        clicks.filter(col("page") != "")
        .groupBy(truncate_to_day())
        .agg(top_pages.alias("top"), count("*").alias("day_clicks"))
        .select(
            "timestamp_day",
            inline("top").alias("page", "estimated_clicks"),
            "day_clicks",
        )
        .filter(col("estimated_clicks") >= (min_share - max_error) * col("day_clicks"))
    )
