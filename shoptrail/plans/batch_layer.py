"""Plans that run the batch and serving layers on the dataset's archive."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs.batch_layer import (
    get_batch_table,
    register_recent_activity_view,
    run_batch_layer,
)
from shoptrail.jobs.serving import ServingCounts, VisitorSketches
from shoptrail.operators.ingest import (
    to_micro_batch_activity,
    decode_clicks,
    flatten_input_props,
)
from shoptrail.operators.offsets import unread_messages
from shoptrail.plans.sql_parts import (
    ACTION_COUNTS_EXPR,
    MESSAGE_CLICKS_CTE,
    UNARCHIVED_CLICKS_CTE,
    UNIQUE_VISITORS_EXPR,
)
from shoptrail.plans.staging import stage_archive
from shoptrail.sources.dataset import Dataset
from shoptrail.sources.replay import OFFSET_ORDER, replayed
from shoptrail.sources.workspace import Materialized, Workspace
from shoptrail.streaming.archiving import start_archiving
from shoptrail.streaming.runtime import AVAILABLE_NOW_TRIGGER


def _epoch_seconds(utc_time: str) -> int:
    return int(datetime.fromisoformat(utc_time).replace(tzinfo=UTC).timestamp())


# Default run times for one day of the schedule. The archive ends at noon.
MORNING = _epoch_seconds("2024-03-16 09:00")
NOON = _epoch_seconds("2024-03-16 12:00")
AFTERNOON = _epoch_seconds("2024-03-16 15:00")
MIDNIGHT = _epoch_seconds("2024-03-17 00:00")


def _look_back_predicate(as_of: int) -> str:
    return f"timestamp_hour >= {(as_of - 21600) * 1000}"


BATCH_LAYER_JOB_SQL = f"""
SELECT product, timestamp_hour, {ACTION_COUNTS_EXPR}, {UNIQUE_VISITORS_EXPR}
FROM activity_archive WHERE {_look_back_predicate(NOON)} GROUP BY ALL"""


def batch_layer_job(spark: SparkSession, data_dir: str, as_of: int = NOON) -> DataFrame:
    """Run the batch layer once; return exact action and visitor counts for the last six hours."""
    workspace = Workspace(spark, "batch-layer")
    archive = stage_archive(workspace, Dataset(spark, data_dir).archive_rows())
    return run_batch_layer(
        archive, get_batch_table(spark, workspace.path("batch")), as_of
    ).figures


_TRAFFIC_PER_PAGE_SQL = """
SELECT page, timestamp_hour, count(*) AS click_count, count(DISTINCT visitor) AS unique_visitors
FROM activity GROUP BY page, timestamp_hour"""

BATCH_VIEW_QUERIES_SQL = f"""
WITH activity AS (FROM activity_archive WHERE {_look_back_predicate(NOON)}) {_TRAFFIC_PER_PAGE_SQL}"""


def batch_view_queries(
    spark: SparkSession,
    data_dir: str,
    sql: str = _TRAFFIC_PER_PAGE_SQL,
    as_of: int = NOON,
) -> DataFrame:
    """Run ``sql`` against the batch layer's ``activity`` view; defaults to traffic per page."""
    archive_rows = Dataset(spark, data_dir).archive_rows()
    register_recent_activity_view(
        stage_archive(Workspace(spark, "batch-view"), archive_rows), as_of
    )
    return spark.sql(sql)


BATCH_LAYER_APPEND_RUNS_SQL = f"""
WITH hourly AS (SELECT product, timestamp_hour, {ACTION_COUNTS_EXPR} FROM activity_archive GROUP BY ALL)
FROM hourly WHERE {_look_back_predicate(MORNING)} UNION ALL FROM hourly WHERE {_look_back_predicate(NOON)}"""


def batch_layer_append_runs(
    spark: SparkSession, data_dir: str, schedule: tuple[int, ...] = (MORNING, NOON)
) -> DataFrame:
    """Run the batch layer on a schedule in append mode; return the rows from all runs."""
    workspace = Workspace(spark, "batch-append")
    archive = stage_archive(workspace, Dataset(spark, data_dir).archive_rows())
    batch_table = get_batch_table(spark, workspace.path("batch"))
    for as_of in schedule:
        run_batch_layer(archive, batch_table, as_of)
    return batch_table.read()


BATCH_LAYER_REPLACE_HOURS_SQL = f"""
WITH {UNARCHIVED_CLICKS_CTE}
SELECT product, timestamp_hour, {ACTION_COUNTS_EXPR} FROM (
    SELECT product, timestamp_hour, action FROM activity_archive WHERE {_look_back_predicate(NOON)}
    UNION ALL
    SELECT product, timestamp_hour, action FROM unarchived WHERE {_look_back_predicate(AFTERNOON)}
) GROUP BY ALL"""


def batch_layer_replace_hours(
    spark: SparkSession,
    data_dir: str,
    first_run: int = NOON,
    second_run: int = AFTERNOON,
) -> DataFrame:
    """Run the batch layer, archive new clicks, and rerun it, overwriting the recomputed hours."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "batch-replace")
    archive = stage_archive(workspace, dataset.archive_rows())
    batch_table = get_batch_table(spark, workspace.path("batch"))
    run_batch_layer(archive, batch_table, first_run, mode="replace")
    with Materialized(archive.positions()) as positions:
        new_messages = unread_messages(dataset.messages(), positions.lookup)
        archive.append(flatten_input_props(to_micro_batch_activity(new_messages)))
    run_batch_layer(archive, batch_table, second_run, mode="replace")
    return batch_table.read()


TOPIC_TO_BATCH_TABLE_SQL = f"""
WITH {MESSAGE_CLICKS_CTE}
SELECT product, timestamp_hour, {ACTION_COUNTS_EXPR}, {UNIQUE_VISITORS_EXPR}
FROM clicks WHERE {_look_back_predicate(MIDNIGHT)} GROUP BY ALL"""


def topic_to_batch_table(
    spark: SparkSession, data_dir: str, as_of: int = MIDNIGHT
) -> DataFrame:
    """Stream the topic into a new archive, then run the batch layer on the archived files."""
    workspace = Workspace(spark, "topic-to-batch")
    archive = stage_archive(workspace)
    checkpoint = workspace.path("checkpoint")
    with replayed(Dataset(spark, data_dir).messages(), OFFSET_ORDER) as topic:
        start_archiving(
            topic.stream(), archive, checkpoint, AVAILABLE_NOW_TRIGGER
        ).awaitTermination()
    return run_batch_layer(
        archive, get_batch_table(spark, workspace.path("batch")), as_of
    ).figures


SERVING_MERGE_ACTIVITY_SQL = f"""
WITH {UNARCHIVED_CLICKS_CTE}
SELECT product, timestamp_hour, {ACTION_COUNTS_EXPR},
    CASE WHEN count(DISTINCT side) = 2 THEN 'both' ELSE min(side) END AS layer
FROM (
    SELECT product, timestamp_hour, action, 'batch' AS side FROM activity_archive
    UNION ALL SELECT product, timestamp_hour, action, 'speed' FROM unarchived
) GROUP BY product, timestamp_hour"""


def serving_merge_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge action counts from the archive and the topic without double-counting the overlap."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "serving-counts")
    counts = ServingCounts(spark, workspace.root, workspace.remove)
    counts.load_archive(dataset.archive_rows())
    counts.merge_messages(dataset.messages())
    return counts.read()


VISITOR_SKETCH_TABLE_EXACT_SQL = f"""
SELECT product, timestamp_hour, {UNIQUE_VISITORS_EXPR} FROM activity_archive GROUP BY ALL"""


def visitor_sketch_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a visitor sketch per archived product and hour; return estimates from the stored table."""
    sketches = VisitorSketches(spark, Workspace(spark, "sketches").path("sketches"))
    sketches.add(Dataset(spark, data_dir).archive_rows())
    return sketches.estimates()


SERVING_MERGE_VISITORS_EXACT_SQL = f"""
WITH {MESSAGE_CLICKS_CTE}
SELECT product, timestamp_hour, {UNIQUE_VISITORS_EXPR} FROM (
    SELECT product, timestamp_hour, visitor FROM activity_archive
    UNION ALL SELECT product, timestamp_hour, visitor FROM clicks
) GROUP BY ALL"""


def serving_merge_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic's visitors into the archive's stored sketches without double-counting."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "serving-visitors")
    sketches = VisitorSketches(spark, workspace.path("sketches"), workspace.remove)
    sketches.add(dataset.archive_rows())
    sketches.add(decode_clicks(dataset.messages()))
    return sketches.estimates()
