"""Reports on the shop's traffic sources."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import referrers
from shoptrail.plans.sql_parts import ACTION_COUNTS_EXPR, DAY_EXPR, UNIQUE_VISITORS_EXPR
from shoptrail.sources.dataset import Dataset

REFERRER_TRAFFIC_SQL = f"""
SELECT *, click_count / sum(click_count) OVER (PARTITION BY timestamp_day) AS click_share
FROM (
    SELECT referrer, {DAY_EXPR}, count(*) AS click_count, {ACTION_COUNTS_EXPR}, {UNIQUE_VISITORS_EXPR}
    FROM click_events GROUP BY ALL
)"""


def referrer_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks, actions and unique visitors per referrer and day."""
    return referrers.traffic_by_referrer(Dataset(spark, data_dir).clicks())


PURCHASE_ATTRIBUTION_SQL = """
WITH touches AS (
    SELECT visitor, adjusted_timestamp AS touch_time, min(referrer) AS touch FROM click_events
    WHERE referrer NOT IN ('', 'Internal') AND visitor IS NOT NULL GROUP BY ALL
),
purchases AS (FROM click_events WHERE action = 'purchase')
SELECT product,
    CASE WHEN adjusted_timestamp::HUGEINT - touch_time <= 604800000 THEN touch END AS referrer,
    count(*) AS purchase_count
FROM purchases p ASOF LEFT JOIN touches t
    ON p.visitor = t.visitor AND adjusted_timestamp >= touch_time
GROUP BY 1, 2"""


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per product and external referrer using last-touch attribution."""
    return referrers.last_touch_purchases(Dataset(spark, data_dir).clicks())


REFERRER_AUDIENCE_OVERLAP_EXACT_SQL = """
WITH audiences AS (
    SELECT referrer, list(DISTINCT visitor) AS visitors FROM click_events
    WHERE referrer IN (SELECT referrer FROM referrer_list) AND referrer <> 'Internal'
        AND visitor IS NOT NULL
    GROUP BY referrer
)
SELECT a.referrer AS referrer_a, b.referrer AS referrer_b,
    list_unique(a.visitors || b.visitors)::BIGINT AS either_visitors,
    len(a.visitors) + len(b.visitors) - either_visitors AS shared_visitors
FROM audiences a JOIN audiences b ON a.referrer < b.referrer"""


def referrer_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of shared visitors for each pair of external referrers."""
    dataset = Dataset(spark, data_dir)
    return referrers.estimate_audience_overlaps(dataset.clicks(), dataset.referrers())


def referrer_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drop in conversion probability when each external referrer is removed."""
    dataset = Dataset(spark, data_dir)
    return referrers.compute_removal_effects(dataset.clicks(), dataset.referrers())
