"""Plans that run stateful streaming jobs on the dataset's messages, replayed in arrival order."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shoptrail.plans.sql_parts import (
    ACTION_COUNTS_EXPR,
    LIFETIME_CLICKS_CTE,
    MESSAGE_CLICKS_CTE,
    ON_TIME_CLICKS_CTE,
    UNIQUE_VISITORS_EXPR,
    build_sessionize_sql,
)
from shoptrail.schemas import CLICK_FIELDS, CLICKS_VIEW
from shoptrail.sources.dataset import Dataset
from shoptrail.sources.replay import ARRIVAL_ORDER, replayed
from shoptrail.sources.rewrites import DeleteCallback
from shoptrail.sources.tables import Table
from shoptrail.sources.workspace import Workspace
from shoptrail.streaming import carts, expiry, resends, serving, visits
from shoptrail.streaming.arrivals import Arrivals
from shoptrail.streaming.closed_hours import ClosedHours
from shoptrail.streaming.runtime import AVAILABLE_NOW_TRIGGER, await_all
from shoptrail.streaming.totals import ACTIVITY_VIEW, VISITORS_VIEW


@contextmanager
def _replay_arrivals(spark: SparkSession, data_dir: str) -> Iterator[Arrivals]:
    with replayed(Dataset(spark, data_dir).messages(), ARRIVAL_ORDER) as topic:
        yield Arrivals(topic.stream, grace_ms=0)


def _create_output_and_checkpoint_paths(
    spark: SparkSession, label: str
) -> tuple[str, str]:
    workspace = Workspace(spark, label)
    return workspace.path("output"), workspace.path("checkpoint")


def _create_upsert_table_and_checkpoint(
    spark: SparkSession,
    table_factory: Callable[[SparkSession, str, DeleteCallback], Table],
) -> tuple[Table, str]:
    workspace = Workspace(spark, "upserts")
    table = table_factory(spark, workspace.path("output"), workspace.remove)
    return table, workspace.path("checkpoint")


STREAM_ACTIVITY_UPSERT_SQL = f"""
WITH {MESSAGE_CLICKS_CTE}
SELECT *, CASE WHEN purchase_count = 0 THEN 0 ELSE page_view_count // purchase_count END
    AS under_exposed
FROM (SELECT product, timestamp_hour, {ACTION_COUNTS_EXPR} FROM clicks GROUP BY ALL)"""


def stream_activity_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert running counts and under-exposure ratios into a serving table on each micro-batch."""
    table, checkpoint = _create_upsert_table_and_checkpoint(
        spark, serving.running_counts_table
    )
    with _replay_arrivals(spark, data_dir) as arrivals:
        messages = arrivals.stream()
        await_all(
            serving.start_upserting_counts(
                messages, table, checkpoint, AVAILABLE_NOW_TRIGGER
            )
        )
    return table.read()


_REFERRER_HOURS_SQL = f"""
SELECT referrer, timestamp_hour, count(*) AS click_count,
    count_if(action = 'purchase') AS purchase_count
FROM {CLICKS_VIEW} GROUP BY referrer, timestamp_hour"""

STREAM_REFERRER_HOURS_SQL = f"""
WITH {MESSAGE_CLICKS_CTE}
SELECT referrer, timestamp_hour, count(*) AS click_count,
    count(*) FILTER (action = 'purchase') AS purchase_count
FROM clicks GROUP BY ALL"""


def _referrer_hours_table(
    spark: SparkSession, path: str, discard: DeleteCallback
) -> Table:
    schema = "referrer string, timestamp_hour bigint, click_count bigint, purchase_count bigint"
    return Table(spark, path, schema, ["timestamp_hour"], discard)


def stream_referrer_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert click and purchase counts per referrer and hour using a streaming SQL query."""
    table, checkpoint = _create_upsert_table_and_checkpoint(
        spark, _referrer_hours_table
    )
    keys = ["referrer", "timestamp_hour"]
    with _replay_arrivals(spark, data_dir) as arrivals:
        serving.register_activity_view(arrivals.stream())
        totals = spark.sql(_REFERRER_HOURS_SQL)
        await_all(
            serving.start_upsert_stream(
                totals, keys, table, checkpoint, AVAILABLE_NOW_TRIGGER
            )
        )
    return table.read()


_LIFETIMES_CTE = f"""{LIFETIME_CLICKS_CTE},
lives AS (
    SELECT product, timestamp_hour, min(arrival) AS first_arrival, max(arrival) AS last_arrival,
        {ACTION_COUNTS_EXPR}, {UNIQUE_VISITORS_EXPR}, (SELECT newest FROM clock) AS newest
    FROM life_clicks GROUP BY product, timestamp_hour, run_no
)"""

STREAM_IDLE_EXPIRY_SQL = f"""
WITH {_LIFETIMES_CTE}
SELECT * EXCLUDE (unique_visitors, newest), newest > last_arrival + 7200000 AS expired FROM lives"""


def stream_idle_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions with a two-hour idle timeout; return one row per key and state lifetime."""
    path, checkpoint = _create_output_and_checkpoint_paths(spark, "idle-expiry")
    expired_table = expiry.expired_lifetimes_table(spark, path)
    with _replay_arrivals(spark, data_dir) as arrivals:
        await_all(
            expiry.start_expiring_counts(
                arrivals, expired_table, checkpoint, AVAILABLE_NOW_TRIGGER
            )
        )
    return expiry.read_lifetimes(expired_table, checkpoint)


STREAM_LIVE_VISITOR_STATE_EXACT_SQL = f"""
WITH {_LIFETIMES_CTE}
SELECT product, timestamp_hour, last_arrival, unique_visitors
FROM lives WHERE last_arrival >= newest - 7200000"""


def stream_live_visitor_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain visitor sketches with an idle timeout; return the view of all unexpired keys."""
    checkpoint = Workspace(spark, "live-visitors").path("checkpoint")
    with _replay_arrivals(spark, data_dir) as arrivals:
        expiry.start_live_visitors(
            arrivals, checkpoint, AVAILABLE_NOW_TRIGGER
        ).await_termination()
    return spark.table(VISITORS_VIEW)


def _build_latest_snapshots_sql(metric_columns: str) -> str:
    return f"""
WITH {_LIFETIMES_CTE},
snapshots AS (
    SELECT *, (newest // 4000 + 1) * 4000 - unnest(range(0, 28000, 4000)) AS snapshot_time
    FROM lives
)
SELECT product, timestamp_hour, {metric_columns}, snapshot_time
FROM snapshots WHERE first_arrival < snapshot_time AND last_arrival >= snapshot_time - 7200000
QUALIFY snapshot_time = max(snapshot_time) OVER (PARTITION BY product, timestamp_hour)"""


STREAM_SNAPSHOT_WINDOW_SQL = _build_latest_snapshots_sql(
    "purchase_count, add_to_cart_count, page_view_count"
)


def stream_snapshot_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's latest counts from the state snapshots of the last 28 seconds."""
    checkpoint = Workspace(spark, "snapshot-window").path("checkpoint")
    with _replay_arrivals(spark, data_dir) as arrivals:
        expiry.start_snapshot_window(
            arrivals, checkpoint, AVAILABLE_NOW_TRIGGER
        ).await_termination()
    return spark.table(ACTIVITY_VIEW)


STREAM_VISITOR_WINDOW_EXACT_SQL = _build_latest_snapshots_sql("unique_visitors")


def stream_visitor_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's latest visitor estimate from the state snapshots of the last 28 seconds."""
    checkpoint = Workspace(spark, "visitor-window").path("checkpoint")
    with _replay_arrivals(spark, data_dir) as arrivals:
        views = expiry.start_snapshot_window(
            arrivals, checkpoint, AVAILABLE_NOW_TRIGGER, VISITORS_VIEW
        )
        views.await_termination()
    return spark.table(VISITORS_VIEW)


STREAM_CLOSED_HOURS_SQL = f"""
WITH {MESSAGE_CLICKS_CTE},
closed AS (
    SELECT *, arrival - 10800000 >= timestamp_hour AS late FROM clicks
    WHERE timestamp_hour <= (SELECT newest FROM clock) - 10800000
)
SELECT product, timestamp_hour, {ACTION_COUNTS_EXPR}, count(*) FILTER (late) AS late_clicks
FROM (SELECT * REPLACE (CASE WHEN NOT late THEN action END AS action) FROM closed) GROUP BY ALL"""


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each hourly window's counts once, on close; return them with late click counts."""
    path, checkpoint = _create_output_and_checkpoint_paths(spark, "closed-hours")
    closed_hours = ClosedHours(spark, path)
    with _replay_arrivals(spark, data_dir) as arrivals:
        await_all(*closed_hours.start(arrivals, checkpoint, AVAILABLE_NOW_TRIGGER))
    return closed_hours.read()


STREAM_DROP_RESENT_CLICKS_SQL = f"""
WITH {MESSAGE_CLICKS_CTE} SELECT DISTINCT {", ".join(CLICK_FIELDS)} FROM clicks"""


def stream_drop_resent_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and store clicks, regardless of how often or how late duplicates arrive."""
    path, checkpoint = _create_output_and_checkpoint_paths(spark, "distinct-clicks")
    table = resends.distinct_clicks_table(spark, path)
    with _replay_arrivals(spark, data_dir) as arrivals:
        messages = arrivals.stream()
        await_all(
            resends.start_dropping_resends(
                messages, table, checkpoint, AVAILABLE_NOW_TRIGGER
            )
        )
    return table.read().select(*CLICK_FIELDS)


STREAM_TRENDING_PRODUCTS_SQL = f"""
WITH {ON_TIME_CLICKS_CTE},
views AS (
    SELECT product,
        adjusted_timestamp // 600000 * 600000 - unnest(range(0, 3600000, 600000)) AS window_start
    FROM timely WHERE action = 'page_view' AND product IS NOT NULL
)
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product))::INT AS place,
    product, count(*) AS page_view_count
FROM views GROUP BY window_start, product QUALIFY place <= 10"""


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the ten most viewed products per one-hour sliding window."""
    table, checkpoint = _create_upsert_table_and_checkpoint(
        spark, serving.trending_table
    )
    with _replay_arrivals(spark, data_dir) as arrivals:
        await_all(
            serving.start_trending(arrivals, table, checkpoint, AVAILABLE_NOW_TRIGGER)
        )
    return table.read().drop("timestamp_day")


_ON_TIME_VISITOR_CLICKS = "timely WHERE visitor IS NOT NULL"

STREAM_SESSIONS_SQL = f"""
WITH {ON_TIME_CLICKS_CTE}
SELECT visitor, min(adjusted_timestamp) AS session_start, max(adjusted_timestamp) AS session_end,
    count(*) AS click_count, count(*) FILTER (action = 'purchase') AS purchase_count
FROM ({build_sessionize_sql(_ON_TIME_VISITOR_CLICKS, "visitor", "adjusted_timestamp", 1800000)})
GROUP BY visitor, run_no"""


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the click stream and return both closed and open sessions."""
    path, checkpoint = _create_output_and_checkpoint_paths(spark, "visits")
    closed_sessions = visits.finished_visits_table(spark, path)
    with _replay_arrivals(spark, data_dir) as arrivals:
        await_all(
            visits.start_visits(
                arrivals, closed_sessions, checkpoint, AVAILABLE_NOW_TRIGGER
            )
        )
    return visits.read_visits(closed_sessions, checkpoint)


STREAM_ABANDONED_CARTS_SQL = f"""
WITH {ON_TIME_CLICKS_CTE}
SELECT topic, kafka_partition, msg_offset, visitor, product, adjusted_timestamp AS cart_time
FROM timely cart
WHERE action = 'add_to_cart' AND visitor IS NOT NULL AND product IS NOT NULL
    AND adjusted_timestamp < (SELECT newest FROM clock) - 10800000
    AND NOT EXISTS (
        FROM timely bought
        WHERE bought.action = 'purchase'
            AND bought.visitor = cart.visitor AND bought.product = cart.product
            AND bought.adjusted_timestamp - cart.adjusted_timestamp BETWEEN 0 AND 3600000
    )"""


def stream_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart additions confirmed to have no matching purchase within one hour."""
    path, checkpoint = _create_output_and_checkpoint_paths(spark, "abandoned-carts")
    table = carts.abandoned_carts_table(spark, path)
    with _replay_arrivals(spark, data_dir) as arrivals:
        await_all(
            carts.start_abandoned_carts(
                arrivals, table, checkpoint, AVAILABLE_NOW_TRIGGER
            )
        )
    return carts.read_abandoned_carts(table, checkpoint).drop("timestamp_day")
