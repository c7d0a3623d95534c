"""Forecast next-day page views as daily volume * product share * hour-of-day share.

Most products have too few views to estimate intraday seasonality, so all use the shop-wide profile.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    percentile,
    pmod,
    sequence,
    try_divide,
    when,
)

from shoptrail.functions.times import DAY_MS, HOUR_MS, int_div, time_slot_index
from shoptrail.schemas import PRODUCT_HOUR_KEYS
from shoptrail.sources.workspace import Materialized

_HALF_LIFE_DAYS = 7
_SAME_WEEKDAY_WEIGHT = 3
# Weighted percentiles require integer frequencies.
_WEIGHT_RESOLUTION = 1_000_000


def _hour_of_day() -> Column:
    return pmod(int_div("timestamp_hour", HOUR_MS), DAY_MS // HOUR_MS).alias(
        "hour_of_day"
    )


def _compute_shares(weighted_views: DataFrame, key: str) -> DataFrame:
    share = try_divide(F.sum("views"), weighted_views.agg(F.sum("views")).scalar())
    return weighted_views.groupBy(key).agg(share.alias(f"{key}_share"))


def forecast_day(
    hourly_views: DataFrame, products: DataFrame, day_start: int
) -> DataFrame:
    """Compute each product's hourly ``forecast_views`` for the 24 hours from ``day_start``.

    Only hours before ``day_start`` are used. Recent days and the same weekday get higher weights.
    Daily volume is the weighted median of the daily totals, and larger days are scaled down to it,
    so the forecast is robust to both traffic spikes and a few clicks with incorrect timestamps.
    """
    days_before = day_start // DAY_MS - time_slot_index("timestamp_hour", DAY_MS)
    history = hourly_views.filter(col("timestamp_hour") < day_start).select(
        "product", "page_view_count", _hour_of_day(), days_before.alias("days_before")
    )
    weekday_weight = when(col("days_before") % 7 == 0, _SAME_WEEKDAY_WEIGHT).otherwise(
        1
    )
    daily_totals = Materialized(
        history.groupBy("days_before")
        .agg(F.sum("page_view_count").alias("day_views"))
        .withColumn(
            "weight", weekday_weight * F.pow(0.5, col("days_before") / _HALF_LIFE_DAYS)
        ),
        volume=percentile("day_views", 0.5, ceil(col("weight") * _WEIGHT_RESOLUTION)),
    )
    daily_volume = lit(daily_totals.metrics["volume"] or 0.0)
    weighted_views = history.join(daily_totals.lookup, "days_before").withColumn(
        "views",
        col("page_view_count") * col("weight") / greatest("day_views", daily_volume),
    )

    hours = sequence(lit(day_start), lit(day_start + DAY_MS - 1), lit(HOUR_MS))
    expected_views = daily_volume * col("product_share") * col("hour_of_day_share")
    return (
        products.join(_compute_shares(weighted_views, "product"), "product", "left")
        .withColumn("timestamp_hour", explode(hours.cast("array<bigint>")))
        .select("*", _hour_of_day())
        .join(_compute_shares(weighted_views, "hour_of_day"), "hour_of_day", "left")
        .select(
            *PRODUCT_HOUR_KEYS,
            coalesce(expected_views, lit(0.0)).alias("forecast_views"),
        )
    )
