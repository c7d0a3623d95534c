"""Visitor action types and expressions for counting them."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from shoptrail.functions.times import int_div

# Actions reported by producers. Other values are valid but do not count toward any of these.
PURCHASE = "purchase"
ADD_TO_CART = "add_to_cart"
PAGE_VIEW = "page_view"
ACTIONS = (PURCHASE, ADD_TO_CART, PAGE_VIEW)

COUNT_COLUMNS = tuple(f"{action}_count" for action in ACTIONS)


def action_is(*actions: str) -> Column:
    """Return whether a click's action exactly matches one of ``actions``, or null if it is null."""
    return col("action").isin(*actions)


def action_count_aggs(actions: Iterable[str] = ACTIONS) -> list[Column]:
    """Build an ``<action>_count`` aggregate for each action."""
    return [count_if(action_is(action)).alias(f"{action}_count") for action in actions]


def action_flags() -> dict[str, Column]:
    """One-hot encode a click's action as count columns: 1 for its action and 0 for the others."""
    return {
        f"{action}_count": when(action_is(action), 1).otherwise(0) for action in ACTIONS
    }


def sum_aggs(columns: Iterable[str] = COUNT_COLUMNS) -> list[Column]:
    """Build aggregates that sum partial counts and preserve their column names."""
    return [F.sum(name).alias(name) for name in columns]


def views_per_purchase() -> Column:
    """Return page views per purchase, rounded down, as ``under_exposed``; 0 with no purchases."""
    purchases = col("purchase_count")
    ratio = when(purchases > 0, int_div("page_view_count", purchases)).otherwise(0)
    return ratio.alias("under_exposed")
