"""Click ingestion and export plans for messages and text logs, with data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length

from shoptrail.functions.lines import STATUS_LOADED
from shoptrail.jobs.text_logs import LogBackfill, export_lines
from shoptrail.operators import ingest, quality
from shoptrail.plans.sql_parts import (
    DAY_EXPR,
    HOUR_EXPR,
    LIFETIME_CLICKS_CTE,
    MESSAGE_CLICKS_CTE,
)
from shoptrail.schemas import CLICK_FIELDS, CLICK_TEXT_FIELDS, POSITION_KEYS
from shoptrail.sources.dataset import Dataset
from shoptrail.sources.topics import FolderTopic
from shoptrail.sources.workspace import Workspace
from shoptrail.streaming.archiving import quarantine_table
from shoptrail.streaming.totals import IDLE_MS

_TEXT_COLUMNS = ", ".join(CLICK_TEXT_FIELDS)

DECODE_MESSAGES_SQL = f"""
WITH {MESSAGE_CLICKS_CTE}
SELECT topic, kafka_partition, msg_offset, adjusted_timestamp, {_TEXT_COLUMNS} FROM clicks"""


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid messages into typed clicks with their topic, partition and offset."""
    clicks = ingest.decode_clicks(Dataset(spark, data_dir).messages())
    return clicks.select(*POSITION_KEYS, *CLICK_FIELDS)


QUARANTINE_MESSAGES_SQL = f"""
WITH {MESSAGE_CLICKS_CTE}
SELECT topic, kafka_partition, msg_offset,
    CASE WHEN msg_value IS NULL THEN 'null_value'
        WHEN json_type(body) = 'OBJECT' THEN 'bad_timestamp' ELSE 'not_object' END AS reason,
    octet_length(msg_value) AS value_bytes
FROM messages WHERE adjusted_timestamp IS NULL"""


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages with their raw payloads; return position, reason and size."""
    quarantine = quarantine_table(
        spark, Workspace(spark, "quarantine").path("messages")
    )
    decoded = ingest.with_click_columns(Dataset(spark, data_dir).messages())
    quarantine.append_missing(ingest.rejected_messages(decoded), match_on=POSITION_KEYS)
    value_bytes = octet_length("msg_value").cast("bigint").alias("value_bytes")
    return quarantine.read().select(*POSITION_KEYS, "reason", value_bytes)


ACTIVITY_WITH_OFFSET_RANGES_SQL = f"""
WITH {MESSAGE_CLICKS_CTE},
ranges AS (
    SELECT topic, kafka_partition, msg_offset,
        (min(msg_offset) OVER batch)::VARCHAR AS from_offset,
        (max(msg_offset) OVER batch + 1)::VARCHAR AS until_offset
    FROM messages WINDOW batch AS (PARTITION BY topic, kafka_partition, arrival // 4000)
)
SELECT topic, kafka_partition, msg_offset, timestamp_hour, {_TEXT_COLUMNS},
    from_offset, until_offset
FROM clicks JOIN ranges USING (topic, kafka_partition, msg_offset)"""


def activity_with_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild archive rows from stored messages, with offset ranges per 4-second micro-batch."""
    activity = ingest.to_micro_batch_activity(Dataset(spark, data_dir).messages())
    return ingest.flatten_input_props(activity).select(
        *POSITION_KEYS,
        "timestamp_hour",
        *CLICK_TEXT_FIELDS,
        "from_offset",
        "until_offset",
    )


PUBLISHED_CLICKS_WITHOUT_VALUES_SQL = f"""
SELECT 'shop_web' AS topic, file_no::VARCHAR AS msg_key, adjusted_timestamp, {_TEXT_COLUMNS}
FROM click_events"""


def publish_clicks(
    spark: SparkSession, data_dir: str, topic: str = "shop_web"
) -> DataFrame:
    """Publish all clicks to a folder topic, then read back and decode the messages."""
    destination = FolderTopic(spark, Workspace(spark, "publish").path("topic"))
    destination.publish(
        ingest.encode_messages(Dataset(spark, data_dir).clicks(), topic)
    )
    return ingest.with_click_columns(destination.read()).select(
        "topic",
        col("msg_key").cast("string"),
        col("msg_value").cast("string"),
        *CLICK_FIELDS,
    )


EXPORT_TAB_SEPARATED_SQL = """
SELECT concat_ws(
    chr(9), adjusted_timestamp, coalesce(referrer, 'null'), coalesce(action, 'null'),
    coalesce(prev_page, 'null'), coalesce(visitor, 'null'), coalesce(page, 'null'),
    coalesce(product, 'null')
) AS line FROM click_events"""


def export_tab_separated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every click as a tab-separated line of text, and return the lines."""
    return export_lines(
        Dataset(spark, data_dir).clicks(), Workspace(spark, "export").path("lines")
    )


BACKFILL_WEBLOG_SQL = f"""
WITH split AS (SELECT *, string_split(line_text, chr(9)) AS fields FROM weblog_lines),
judged AS (
    SELECT *, CASE WHEN len(fields) <> 7 THEN 'field_count'
        WHEN regexp_full_match(fields[1], '-?[0-9]{{1,18}}') THEN 'loaded'
        ELSE 'bad_timestamp' END AS status
    FROM split
),
kept AS (SELECT *, CASE WHEN status = 'loaded' THEN fields END AS f FROM judged)
SELECT log_no, line_no, status, f[1]::BIGINT AS adjusted_timestamp, {HOUR_EXPR},
    nullif(f[2], 'null') AS referrer, nullif(f[3], 'null') AS action,
    nullif(f[4], 'null') AS prev_page, nullif(f[5], 'null') AS visitor,
    nullif(f[6], 'null') AS page, nullif(f[7], 'null') AS product
FROM kept"""


def backfill_weblog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill logs into an hourly table, quarantining invalid lines; return each line's status."""
    workspace = Workspace(spark, "backfill")
    backfill = LogBackfill(
        spark, workspace.path("activity"), workspace.path("quarantine")
    )
    backfill.load(Dataset(spark, data_dir).log_lines())
    loaded = backfill.activity.read().withColumn("status", lit(STATUS_LOADED))
    return loaded.unionByName(
        backfill.quarantine.read(), allowMissingColumns=True
    ).select(
        "log_no",
        "line_no",
        "status",
        "adjusted_timestamp",
        "timestamp_hour",
        *CLICK_TEXT_FIELDS,
    )


CLICK_QUALITY_REPORT_SQL = f"""
WITH flagged AS (
    SELECT *, coalesce(product IN (SELECT product FROM product_list), false) AS listed,
        coalesce(referrer IN (SELECT referrer FROM referrer_list), false) AS known
    FROM click_events
)
SELECT {DAY_EXPR}, count(*) AS click_count,
    count(*) FILTER (coalesce(visitor, '') = '') AS missing_visitor,
    count(*) FILTER (coalesce(action, '') NOT IN ('purchase', 'add_to_cart', 'page_view'))
        AS unknown_action,
    count(*) FILTER (NOT listed) AS unlisted_product,
    count(*) FILTER (NOT known) AS unlisted_referrer,
    count(*) FILTER ((coalesce(referrer, '') = 'Internal') = (coalesce(prev_page, '') = ''))
        AS wrong_prev_page,
    count(*) - count(DISTINCT (adjusted_timestamp, {_TEXT_COLUMNS})) AS resent
FROM flagged GROUP BY timestamp_day"""


def click_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates and clicks with missing, unknown or inconsistent values per day."""
    dataset = Dataset(spark, data_dir)
    return quality.count_daily_quality_issues(
        dataset.clicks(), dataset.products(), dataset.referrers()
    )


SORTED_ARRIVAL_DELAYS_SQL = f"""
WITH {MESSAGE_CLICKS_CTE}
SELECT topic, kafka_partition,
    list_sort(list(least(arrival::HUGEINT - adjusted_timestamp, {quality.MAX_DELAY_MS}))) AS delays
FROM clicks GROUP BY topic, kafka_partition"""


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival delay quantiles per partition to help tune the idle timeout and lookback."""
    clicks = ingest.decode_clicks(Dataset(spark, data_dir).messages())
    return quality.arrival_delays(clicks, IDLE_MS)


LAYER_RECONCILIATION_EXACT_SQL = f"""
WITH {LIFETIME_CLICKS_CTE}
SELECT product, timestamp_hour, count(*) AS batch_clicks,
    count(*) FILTER (remembered) AS speed_clicks, count(DISTINCT visitor) AS batch_visitors,
    count(DISTINCT visitor) FILTER (remembered) AS speed_visitors, max(run_no) AS state_resets
FROM (
    SELECT *, run_no = max(run_no) OVER (PARTITION BY product, timestamp_hour) AS remembered
    FROM life_clicks
) GROUP BY ALL"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare speed-layer metrics, subject to state expiry and estimation, with exact counts."""
    clicks = ingest.decode_clicks(Dataset(spark, data_dir).messages())
    return quality.reconcile_layers(clicks, IDLE_MS)
