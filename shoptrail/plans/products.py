"""Reports on products: actions, visitors, rankings and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.actions import (
    ADD_TO_CART,
    PAGE_VIEW,
    PURCHASE,
    action_is,
    views_per_purchase,
)
from shoptrail.functions.times import truncate_to_day
from shoptrail.operators import baskets, metrics, products, reach
from shoptrail.plans.sql_parts import (
    ACTION_COUNTS_EXPR,
    DAY_EXPR,
    HOUR_EXPR,
    UNIQUE_VISITORS_EXPR,
)
from shoptrail.schemas import PRODUCT_HOUR_KEYS
from shoptrail.sources.dataset import Dataset

ACTIVITY_BY_PRODUCT_SQL = (
    f"SELECT product, {HOUR_EXPR}, {ACTION_COUNTS_EXPR} FROM click_events GROUP BY ALL"
)


def activity_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases, cart additions and page views per product and hour over the full history."""
    return metrics.count_actions(metrics.with_hour(Dataset(spark, data_dir).clicks()))


VISITORS_BY_PRODUCT_SQL = f"SELECT product, {HOUR_EXPR}, {UNIQUE_VISITORS_EXPR} FROM click_events GROUP BY ALL"


def visitors_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact unique visitor counts per product and hour over the full history."""
    return metrics.count_visitors(metrics.with_hour(Dataset(spark, data_dir).clicks()))


UNDER_EXPOSURE_RATIO_SQL = f"""
SELECT product, timestamp_hour, page_view_count, purchase_count,
    CASE WHEN purchase_count = 0 THEN 0 ELSE page_view_count // purchase_count END AS under_exposed
FROM (SELECT product, timestamp_hour, {ACTION_COUNTS_EXPR} FROM activity_archive GROUP BY ALL)"""


def under_exposure_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page views per purchase for each archived product and hour.

    A low ratio indicates a product that sells despite few views.
    """
    counts = metrics.count_actions(Dataset(spark, data_dir).archive_rows())
    return counts.select(
        *PRODUCT_HOUR_KEYS, "page_view_count", "purchase_count", views_per_purchase()
    )


VISITOR_SKETCH_DAILY_MERGE_EXACT_SQL = f"""
SELECT 'product' AS scope, product, {DAY_EXPR}, {UNIQUE_VISITORS_EXPR} FROM click_events GROUP BY ALL
UNION ALL SELECT 'shop', NULL, {DAY_EXPR}, {UNIQUE_VISITORS_EXPR} FROM click_events GROUP BY timestamp_day"""


def visitor_sketch_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily reach per product and shop-wide by merging hourly visitor sketches."""
    hourly_sketches = reach.visitor_sketches(
        metrics.with_hour(Dataset(spark, data_dir).clicks())
    )
    return reach.daily_reach(hourly_sketches)


WEEKLY_REACH_EXACT_SQL = f"""
WITH seen AS (SELECT DISTINCT product, {DAY_EXPR}, visitor FROM click_events),
spread AS (SELECT *, unnest(range(7)) AS days_later FROM seen)
SELECT product, (timestamp_day::HUGEINT + days_later * 86400000) AS timestamp_day,
    count(DISTINCT visitor) FILTER (days_later = 0) AS day_visitors,
    count(DISTINCT visitor) AS week_visitors
FROM spread GROUP BY 1, 2 HAVING min(days_later) = 0"""


def weekly_reach_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day unique visitors per product from daily sketches."""
    daily_sketches = reach.visitor_sketches(
        Dataset(spark, data_dir).clicks(), ["product", truncate_to_day()]
    )
    return reach.weekly_reach(daily_sketches)


TRAILING_VISITORS_SQL = f"""
WITH spread AS (SELECT *, unnest(range(7)) AS hours_later FROM activity_archive)
SELECT product, max(timestamp_hour) AS timestamp_hour, {UNIQUE_VISITORS_EXPR},
    count(*) FILTER (action = 'purchase') AS purchase_count
FROM spread GROUP BY product, timestamp_hour // 3600000 + hours_later
HAVING min(hours_later) = 0"""


def trailing_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact unique visitor and purchase counts per product over a trailing window.

    Each window covers an archived hour and the six preceding hours.
    """
    return reach.trailing_reach(Dataset(spark, data_dir).archive_rows())


TOP_PRODUCTS_PER_HOUR_SQL = f"""
WITH hourly AS (
    SELECT product, timestamp_hour, {ACTION_COUNTS_EXPR}
    FROM activity_archive WHERE product IS NOT NULL GROUP BY ALL
)
SELECT timestamp_hour,
    (row_number() OVER (
        PARTITION BY timestamp_hour
        ORDER BY purchase_count DESC, add_to_cart_count DESC, page_view_count DESC, product
    ))::INT AS place,
    product, purchase_count, add_to_cart_count, page_view_count,
    purchase_count / nullif(sum(purchase_count) OVER (PARTITION BY timestamp_hour), 0)
        AS purchase_share
FROM hourly QUALIFY place <= 10"""


def top_products_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per archived hour, with their share of its purchases."""
    return products.rank_best_sellers(Dataset(spark, data_dir).archive_rows())


PRODUCT_HOUR_SPIKES_SQL = f"""
WITH hourly AS (
    SELECT product, {HOUR_EXPR}, count(*) AS page_view_count
    FROM click_events WHERE action = 'page_view' AND product IS NOT NULL GROUP BY ALL
)
SELECT *, coalesce(sum(page_view_count) OVER (
    PARTITION BY product ORDER BY timestamp_hour // 3600000
    RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING
), 0)::BIGINT AS prior_views
FROM hourly QUALIFY page_view_count >= 5 AND page_view_count * 24 >= prior_views * 5"""


def product_hour_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours when a product's views reach five times its average over the prior 24 hours."""
    return products.detect_view_spikes(
        metrics.with_hour(Dataset(spark, data_dir).clicks())
    )


BRAND_ROLLUP_SQL = f"""
WITH branded AS (
    SELECT *, timestamp_hour // 86400000 * 86400000 AS timestamp_day,
        CASE WHEN contains(product, ',') THEN split_part(product, ',', 1) END AS brand
    FROM activity_archive
)
SELECT timestamp_day, 'product' AS scope, brand, product, {ACTION_COUNTS_EXPR}, {UNIQUE_VISITORS_EXPR}
FROM branded GROUP BY timestamp_day, brand, product
UNION ALL SELECT timestamp_day, 'brand', brand, NULL, {ACTION_COUNTS_EXPR}, {UNIQUE_VISITORS_EXPR}
FROM branded GROUP BY timestamp_day, brand
UNION ALL SELECT timestamp_day, 'shop', NULL, NULL, {ACTION_COUNTS_EXPR}, {UNIQUE_VISITORS_EXPR}
FROM branded GROUP BY timestamp_day"""


def brand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily action counts and exact unique visitors at product, brand and shop level."""
    return products.daily_brand_rollup(Dataset(spark, data_dir).archive_rows())


PRODUCT_FUNNEL_SQL = """
WITH viewed AS (
    SELECT product, visitor, min(adjusted_timestamp) AS view_time FROM click_events
    WHERE action = 'page_view' AND product IS NOT NULL AND visitor IS NOT NULL GROUP BY ALL
),
carted AS (
    SELECT product, visitor, min(adjusted_timestamp) AS cart_time
    FROM click_events JOIN viewed USING (product, visitor)
    WHERE action = 'add_to_cart' AND adjusted_timestamp >= view_time GROUP BY ALL
),
bought AS (
    SELECT product, visitor, min(adjusted_timestamp) AS purchase_time
    FROM click_events JOIN carted USING (product, visitor)
    WHERE action = 'purchase' AND adjusted_timestamp >= cart_time GROUP BY ALL
)
SELECT product, count(*) AS viewers, count(cart_time) AS carters, count(purchase_time) AS buyers,
    count(purchase_time) / count(*) AS conversion
FROM viewed LEFT JOIN carted USING (product, visitor) LEFT JOIN bought USING (product, visitor)
GROUP BY product"""


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visitors per product at each ordered funnel step: view, add to cart, purchase."""
    return products.compute_conversion_funnel(Dataset(spark, data_dir).clicks())


UNSOLD_PRODUCTS_SQL = """
SELECT product, count(*) FILTER (action = 'page_view') AS page_view_count,
    count(*) FILTER (action = 'add_to_cart') AS add_to_cart_count,
    max(timestamp_hour) AS last_seen_hour
FROM (SELECT DISTINCT product FROM product_list) LEFT JOIN activity_archive USING (product)
GROUP BY product HAVING count(*) FILTER (action = 'purchase') = 0"""


def unsold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view and add-to-cart counts for catalog products with no archived purchases."""
    dataset = Dataset(spark, data_dir)
    return products.find_unsold_products(dataset.archive_rows(), dataset.products())


def _build_overlaps_cte(actions: str) -> str:
    """Build CTEs for visitor overlap between products, filtered to the given actions.

    Defines ``picks`` (distinct visitor-product pairs), ``sizes`` (visitors per product) and
    ``pairs`` (product pairs with at least two shared visitors).
    """
    return f"""
picks AS (
    SELECT DISTINCT visitor, product FROM click_events
    WHERE action IN ({actions}) AND visitor IS NOT NULL AND product IS NOT NULL
),
sizes AS (SELECT product, count(*) AS visitors FROM picks GROUP BY product),
together AS (
    SELECT a.product, b.product AS other_product, count(*) AS shared
    FROM picks a JOIN picks b ON a.visitor = b.visitor AND a.product <> b.product GROUP BY ALL
),
pairs AS (
    SELECT t.*, a.visitors + b.visitors - shared AS either
    FROM together t JOIN sizes a ON a.product = t.product JOIN sizes b ON b.product = other_product
    WHERE shared >= 2
)"""


_VIEWER_OVERLAPS_CTE = _build_overlaps_cte("'page_view'")
_SHOPPER_OVERLAPS_CTE = _build_overlaps_cte("'add_to_cart', 'purchase'")

CO_VIEWED_PRODUCTS_SQL = f"""
WITH {_VIEWER_OVERLAPS_CTE}
SELECT product,
    (row_number() OVER (PARTITION BY product ORDER BY shared / either DESC, other_product))::INT
        AS place,
    other_product, shared AS shared_visitors, shared / either AS similarity
FROM pairs QUALIFY place <= 10"""


def co_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top ten co-viewed products by Jaccard similarity of their viewers."""
    views = Dataset(spark, data_dir).clicks().filter(action_is(PAGE_VIEW))
    return baskets.find_similar_products(baskets.Baskets(views))


def _read_cart_and_purchase_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).clicks().filter(action_is(ADD_TO_CART, PURCHASE))


PRODUCT_FAMILIES_SQL = f"""
WITH RECURSIVE {_SHOPPER_OVERLAPS_CTE},
related(product, relative) AS (
    SELECT product, product FROM sizes
    UNION
    SELECT other_product, relative FROM related JOIN pairs USING (product)
    WHERE shared * 20 >= either AND relative < other_product
)
SELECT *, count(*) OVER (PARTITION BY family) AS family_size
FROM (SELECT product, min(relative) AS family FROM related GROUP BY product)"""


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families using connected components of the shopper overlap graph."""
    return baskets.find_product_families(
        baskets.Baskets(_read_cart_and_purchase_clicks(spark, data_dir))
    )


BASKET_RULES_SQL = f"""
WITH {_SHOPPER_OVERLAPS_CTE},
total AS (SELECT count(DISTINCT visitor) AS n FROM picks),
frequent AS (FROM pairs WHERE shared * 1000 >= (FROM total)),
rules AS (
    SELECT product AS if_product, NULL AS and_product, other_product AS then_product,
        shared AS basket_count, visitors AS leading_count
    FROM frequent JOIN sizes USING (product)
    UNION ALL
    SELECT a.product, b.product, c.product, count(*), min(shared)
    FROM frequent f
    JOIN picks a ON a.product = f.product AND f.product < f.other_product
    JOIN picks b ON b.product = f.other_product AND b.visitor = a.visitor
    JOIN picks c ON c.visitor = a.visitor AND c.product NOT IN (a.product, b.product)
    GROUP BY ALL
)
SELECT if_product, and_product, then_product, basket_count,
    basket_count / leading_count AS confidence,
    basket_count / leading_count * (FROM total) / visitors AS lift
FROM rules JOIN sizes ON product = then_product
WHERE basket_count >= 2 AND basket_count * 1000 >= (FROM total)
    AND basket_count * 5 >= leading_count"""


def basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules from cart additions and purchases, with confidence and lift."""
    return baskets.mine_association_rules(
        _read_cart_and_purchase_clicks(spark, data_dir)
    )
