"""Reports on page traffic and visitor navigation."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import graphs, navigation, sessions
from shoptrail.plans.sql_parts import DAY_EXPR, SESSION_CLICKS_CTE, UNIQUE_VISITORS_EXPR
from shoptrail.sources.dataset import Dataset

HOME_PAGE = "Page-0"

LANDING_PAGE_BOUNCES_SQL = f"""
WITH {SESSION_CLICKS_CTE},
visits AS (
    SELECT first(page ORDER BY adjusted_timestamp, page NULLS LAST) AS landing_page,
        count(DISTINCT adjusted_timestamp) = 1 AS bounced, bool_or(action = 'purchase') AS bought
    FROM visit_clicks GROUP BY visitor, run_no
)
SELECT landing_page, count(*) AS session_count, count(*) FILTER (bounced) AS bounce_count,
    count(*) FILTER (bought) AS buying_sessions, bounce_count / session_count AS bounce_rate
FROM visits GROUP BY landing_page"""


def landing_page_bounces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions, bounces and sessions with a purchase per landing page."""
    return sessions.landing_pages(Dataset(spark, data_dir).clicks())


TOP_PAGE_PATHS_SQL = f"""
WITH {SESSION_CLICKS_CTE},
steps AS (
    FROM visit_clicks WHERE page <> ''
    QUALIFY page IS DISTINCT FROM
        lag(page) OVER (PARTITION BY visitor, run_no ORDER BY adjusted_timestamp, page)
),
paths AS (
    SELECT page AS first_page, lead(page) OVER visit AS second_page,
        lead(page, 2) OVER visit AS third_page
    FROM steps WINDOW visit AS (PARTITION BY visitor, run_no ORDER BY adjusted_timestamp, page)
)
SELECT (row_number() OVER (ORDER BY count(*) DESC, first_page, second_page, third_page))::INT
        AS place,
    first_page, second_page, third_page, count(*) AS path_count
FROM paths WHERE third_page IS NOT NULL
GROUP BY first_page, second_page, third_page QUALIFY place <= 100"""


def top_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most common three-page paths within sessions."""
    return sessions.most_common_paths(
        sessions.page_paths(Dataset(spark, data_dir).clicks())
    )


_TRANSITIONS_CTE = """
moves AS (FROM click_events WHERE referrer = 'Internal' AND prev_page <> '' AND page <> '')"""

PAGE_TRANSITIONS_SQL = f"""
WITH {_TRANSITIONS_CTE}
SELECT prev_page, page, count(*) AS move_count, {UNIQUE_VISITORS_EXPR},
    count(*) / sum(count(*)) OVER (PARTITION BY prev_page) AS probability
FROM moves GROUP BY prev_page, page"""


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page-to-page transition counts and probabilities for the navigation graph."""
    return navigation.compute_transition_stats(Dataset(spark, data_dir).clicks())


DAILY_PAGE_CLICKS_SQL = f"""
SELECT *, (sum(clicks) OVER (PARTITION BY timestamp_day))::BIGINT AS day_clicks
FROM (SELECT {DAY_EXPR}, page, count(*) AS clicks FROM click_events WHERE page <> '' GROUP BY ALL)"""


def heavy_hitter_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages that receive at least 1% of a day's clicks, with approximate counts."""
    return navigation.find_frequent_pages(Dataset(spark, data_dir).clicks())


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for each page in the navigation graph."""
    graph = navigation.build_page_graph(Dataset(spark, data_dir).clicks())
    return graphs.compute_page_rank(graph).withColumnRenamed("node", "page")


PAGE_CLICK_DEPTH_SQL = f"""
WITH RECURSIVE {_TRANSITIONS_CTE},
reached(page, depth) USING KEY (page) AS (
    SELECT '{HOME_PAGE}', 0
    UNION ALL
    SELECT DISTINCT moves.page, depth + 1 FROM reached JOIN moves ON prev_page = reached.page
    WHERE moves.page NOT IN (SELECT page FROM recurring.reached)
)
SELECT page, depth
FROM (SELECT page FROM moves UNION SELECT prev_page FROM moves) FULL JOIN reached USING (page)"""


def page_click_depth(
    spark: SparkSession, data_dir: str, home_page: str = HOME_PAGE
) -> DataFrame:
    """Return each page's shortest path length from the home page, or null if unreachable."""
    graph = navigation.build_page_graph(Dataset(spark, data_dir).clicks())
    return graphs.shortest_path_lengths(graph, home_page).withColumnRenamed(
        "node", "page"
    )
