"""Reports on visitors and their sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.jobs.visitors import VisitorProfiles, count_without_crawlers
from shoptrail.operators.sessions import sessionize
from shoptrail.operators.visitors import retention_by_cohort
from shoptrail.plans.sql_parts import ACTION_COUNTS_EXPR, HOUR_EXPR, SESSION_CLICKS_CTE
from shoptrail.plans.staging import split_into_loads
from shoptrail.sources.dataset import Dataset
from shoptrail.sources.workspace import Workspace

COHORT_RETENTION_SQL = """
WITH active AS (
    SELECT DISTINCT visitor, adjusted_timestamp // 86400000 AS day_no
    FROM click_events WHERE visitor IS NOT NULL
),
members AS (
    SELECT visitor, min(day_no) AS first_day,
        count(*) OVER (PARTITION BY min(day_no)) AS cohort_size
    FROM active GROUP BY visitor
)
SELECT first_day * 86400000 AS cohort_day, day_no - first_day AS days_since,
    count(*) AS active_visitors, cohort_size, count(*) / cohort_size AS retention
FROM active JOIN members USING (visitor) GROUP BY first_day, day_no, cohort_size"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for visitor cohorts defined by first active day."""
    return retention_by_cohort(Dataset(spark, data_dir).clicks())


VISITOR_PROFILES_SQL = f"""
SELECT visitor, min(adjusted_timestamp) AS first_seen, max(adjusted_timestamp) AS last_seen,
    count(*) AS click_count, {ACTION_COUNTS_EXPR},
    first(product ORDER BY adjusted_timestamp DESC, product DESC) FILTER (product IS NOT NULL)
        AS last_product
FROM click_events WHERE visitor IS NOT NULL GROUP BY visitor"""


def visitor_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert visitor profiles from the click files in three incremental loads."""
    profiles = VisitorProfiles(spark, Workspace(spark, "profiles").path("profiles"))
    loads = split_into_loads(Dataset(spark, data_dir).clicks(), by=col("file_no"))
    for load_no, clicks in enumerate(loads):
        profiles.merge_load(clicks, load_no)
    return profiles.read()


ACTIVITY_WITHOUT_CRAWLERS_SQL = f"""
WITH crawlers AS (
    SELECT DISTINCT visitor, true AS crawls FROM click_events
    GROUP BY visitor, adjusted_timestamp // 60000 HAVING count(*) > 20
),
marked AS (
    SELECT * REPLACE (CASE WHEN crawls IS NULL THEN action END AS action)
    FROM click_events LEFT JOIN crawlers USING (visitor)
)
SELECT product, {HOUR_EXPR}, {ACTION_COUNTS_EXPR}, count(crawls) AS crawler_clicks FROM marked GROUP BY ALL"""


def activity_without_crawlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record crawlers detected by click rate and return hourly action counts excluding them."""
    crawlers_path = Workspace(spark, "crawlers").path("crawlers")
    return count_without_crawlers(Dataset(spark, data_dir).clicks(), crawlers_path)


VISITOR_SESSIONS_SQL = f"""
WITH {SESSION_CLICKS_CTE}
SELECT visitor, min(adjusted_timestamp) AS session_start, max(adjusted_timestamp) AS session_end,
    count(*) AS click_count, {ACTION_COUNTS_EXPR}, count(DISTINCT product) AS product_count
FROM visit_clicks GROUP BY visitor, run_no"""


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize clicks; return each session's time range and action and product counts."""
    return sessionize(Dataset(spark, data_dir).clicks())
