"""Product and brand performance reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    grouping,
    isnotnull,
    lit,
    substring_index,
    try_divide,
    when,
)

from shoptrail.functions.actions import (
    ACTIONS,
    ADD_TO_CART,
    COUNT_COLUMNS,
    PAGE_VIEW,
    PURCHASE,
    action_count_aggs,
    action_is,
    sum_aggs,
)
from shoptrail.functions.times import HOUR_MS, truncate_to_day, int_div
from shoptrail.operators.metrics import exact_visitor_count
from shoptrail.operators.skew import skew_join, top_n_per_key
from shoptrail.schemas import PRODUCT_HOUR_KEYS

TOP_PRODUCTS = 10


def _drop_null_products(df: DataFrame) -> DataFrame:
    return df.filter(col("product").isNotNull())


def rank_best_sellers(activity: DataFrame, places: int = TOP_PRODUCTS) -> DataFrame:
    """Rank each hour's top products by purchases, cart additions and views, with purchase share.

    The hourly total (a row with a null product) ranks first and is dropped after computing shares.
    """
    grouping_sets = [PRODUCT_HOUR_KEYS, ["timestamp_hour"]]
    counts = (
        _drop_null_products(activity)
        .groupingSets(grouping_sets, *PRODUCT_HOUR_KEYS)
        .agg(*action_count_aggs())
    )
    order = [isnotnull("product"), *(desc(name) for name in COUNT_COLUMNS), "product"]
    total_purchases = F.max("purchase_count").over(Window.partitionBy("timestamp_hour"))
    purchase_share = try_divide("purchase_count", total_purchases).alias(
        "purchase_share"
    )
    return (
        top_n_per_key(counts, ["timestamp_hour"], order, places + 1)
        .select(
            "timestamp_hour",
            expr("place - 1 AS place"),
            "product",
            *COUNT_COLUMNS,
            purchase_share
        )
        .filter("place > 0")
    )


def hourly_views(activity: DataFrame) -> DataFrame:
    """Compute ``page_view_count`` per non-null product and hour, omitting hours without views."""
    views = _drop_null_products(activity).filter(action_is(PAGE_VIEW))
    return views.groupBy(*PRODUCT_HOUR_KEYS).agg(count("*").alias("page_view_count"))


def detect_view_spikes(
    activity: DataFrame, factor: int = 5, min_views: int = 5, lookback_hours: int = 24
) -> DataFrame:
    """Find hours in which a product's views are at least ``factor`` times its trailing average."""
    product_window = Window.partitionBy("product").orderBy(
        int_div("timestamp_hour", HOUR_MS)
    )
    views = col("page_view_count")
    prior_views = coalesce(
        F.sum(views).over(product_window.rangeBetween(-lookback_hours, -1)), lit(0)
    )
    return (
        hourly_views(activity)
        .withColumn("prior_views", prior_views)
        .filter(
            (views >= min_views)
            & (views * lookback_hours >= col("prior_views") * factor)
        )
    )


def extract_brand() -> Column:
    """Extract the brand: the text before the first comma in ``product``, or null if no comma."""
    product = col("product")
    return when(product.contains(","), substring_index(product, ",", 1)).alias("brand")


def daily_brand_rollup(activity: DataFrame) -> DataFrame:
    """Roll up daily action counts and exact visitors by ``scope``: product, brand and shop."""
    rollup_keys = ("timestamp_day", "brand", "product")
    scope = (
        when(grouping("product") == 0, "product")
        .when(grouping("brand") == 0, "brand")
        .otherwise("shop")
    )
    return (
        activity.select(
            truncate_to_day("timestamp_hour"),
            extract_brand(),
            "product",
            "action",
            "visitor",
        )
        .groupingSets([rollup_keys, rollup_keys[:2], rollup_keys[:1]], *rollup_keys)
        .agg(scope.alias("scope"), *action_count_aggs(), exact_visitor_count())
        .select(
            "timestamp_day",
            "scope",
            "brand",
            "product",
            *COUNT_COLUMNS,
            "unique_visitors"
        )
    )


def compute_conversion_funnel(clicks: DataFrame) -> DataFrame:
    """Count visitors per product at each funnel stage: view, add to cart, purchase.

    A visitor is a buyer if any cart addition falls between their first view and last purchase.
    Checking the first and last additions is nearly always enough; the others are joined in only
    when those two fall on opposite sides of that interval.
    """
    funnel_keys = ["product", "visitor"]
    event_time = col("adjusted_timestamp")
    funnel_events = _drop_null_products(clicks).filter(
        col("visitor").isNotNull() & action_is(*ACTIONS)
    )

    def get_action_time(action: str) -> Column:
        return when(action_is(action), event_time)

    def is_in_conversion_window(cart_time: Column) -> Column:
        return cart_time.between(first_view, last_purchase)

    first_view = col("first_view")
    last_purchase = col("last_purchase")
    first_cart = col("first_cart")
    last_cart = col("last_cart")
    viewers = (
        funnel_events.groupBy(*funnel_keys)
        .agg(
            F.min(get_action_time(PAGE_VIEW)).alias("first_view"),
            F.min(get_action_time(ADD_TO_CART)).alias("first_cart"),
            F.max(get_action_time(ADD_TO_CART)).alias("last_cart"),
            F.max(get_action_time(PURCHASE)).alias("last_purchase"),
        )
        .filter(first_view.isNotNull())
    )
    base_counts = viewers.groupBy("product").agg(
        count("*").alias("viewers"),
        count_if(last_cart >= first_view).alias("carters"),
        count_if(
            is_in_conversion_window(first_cart) | is_in_conversion_window(last_cart)
        ).alias("buyers"),
    )
    ambiguous_viewers = viewers.filter(
        (first_cart < first_view) & (last_purchase < last_cart)
    )
    cart_events = (
        funnel_events.filter(action_is(ADD_TO_CART))
        .select(*funnel_keys, event_time)
        .distinct()
    )
    additional_buyers = (
        skew_join(cart_events, ambiguous_viewers, funnel_keys)
        .filter(is_in_conversion_window(event_time))
        .groupBy("product")
        .agg(count_distinct("visitor").alias("buyers"))
    )
    return (
        base_counts.unionByName(additional_buyers, allowMissingColumns=True)
        .groupBy("product")
        .agg(*sum_aggs(["viewers", "carters", "buyers"]))
        .withColumn("conversion", col("buyers") / col("viewers"))
    )


def find_unsold_products(activity: DataFrame, listed_products: DataFrame) -> DataFrame:
    """Find unsold listed products, with their views, cart additions and last active hour."""
    product_stats = activity.groupBy("product").agg(
        *action_count_aggs(), F.max("timestamp_hour").alias("last_seen_hour")
    )
    return (
        listed_products.select("product")
        .distinct()
        .join(product_stats, "product", "left")
        .fillna(0, list(COUNT_COLUMNS))
        .filter(col("purchase_count") == 0)
        .select("product", "page_view_count", "add_to_cart_count", "last_seen_hour")
    )
