"""Core metrics per product and hour, shared by the batch and speed layers.

An *activity* DataFrame has at least ``timestamp_hour``, ``product``, ``action`` and ``visitor``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_distinct

from shoptrail.functions.actions import action_count_aggs
from shoptrail.functions.times import truncate_to_hour
from shoptrail.schemas import PRODUCT_HOUR_KEYS

LOOK_BACK_HOURS = 6


def with_hour(clicks: DataFrame) -> DataFrame:
    """Add ``timestamp_hour`` to typed clicks, producing an activity DataFrame."""
    return clicks.select("*", truncate_to_hour())


def exact_visitor_count() -> Column:
    """The aggregate ``unique_visitors``. Spark spreads it by visitor, so a hot key is harmless."""
    return count_distinct("visitor").alias("unique_visitors")


def count_rows(
    df: DataFrame, keys: Sequence[Column | str], count_col: str
) -> DataFrame:
    """Count rows per key into the column ``count_col``."""
    return df.groupBy(*keys).agg(count("*").alias(count_col))


def count_actions(
    activity: DataFrame, keys: Sequence[str] = PRODUCT_HOUR_KEYS
) -> DataFrame:
    """Count purchases, cart additions and page views per key."""
    return activity.groupBy(*keys).agg(*action_count_aggs())


def count_visitors(
    activity: DataFrame, keys: Sequence[str] = PRODUCT_HOUR_KEYS
) -> DataFrame:
    """Return the exact number of unique visitors per key."""
    return activity.groupBy(*keys).agg(exact_visitor_count())


def count_actions_and_visitors(
    activity: DataFrame, keys: Sequence[str] = PRODUCT_HOUR_KEYS
) -> DataFrame:
    """Compute action counts and exact unique visitors per key in a single scan."""
    return activity.groupBy(*keys).agg(*action_count_aggs(), exact_visitor_count())
