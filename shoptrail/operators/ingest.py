"""Parse broker messages and log lines into clicks, and convert clicks to archive rows."""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, create_map, explode, lit, when

from shoptrail.functions import lines, payloads
from shoptrail.functions.times import (
    SECOND_MS,
    arrival_ms,
    truncate_to_day,
    truncate_to_hour,
    time_slot_index,
)
from shoptrail.schemas import CLICK_TEXT_FIELDS, POSITION_KEYS, TOPIC_PARTITION_KEYS
from shoptrail.sources.workspace import Materialized

BATCH_INTERVAL_MS = 4 * SECOND_MS

# Maps each archive column to its key in an activity row's ``input_props`` map.
INPUT_PROPS = {
    "topic": "topic",
    "kafka_partition": "kafkaPartition",
    "from_offset": "fromOffset",
    "until_offset": "untilOffset",
}


def with_click_columns(messages: DataFrame) -> DataFrame:
    """Add the click columns and ``timestamp_hour``, all null for messages without a valid click."""
    # Wrapping in a generator parses the JSON once, however many filters and columns use it.
    parsed = explode(array(payloads.parse_value(col("msg_value"))))
    return (
        messages.withColumn("_parsed", parsed)
        .withColumns(payloads.extract_click_columns(col("_parsed")))
        .select("*", truncate_to_hour())
        .drop("_parsed")
    )


def filter_valid_clicks(decoded: DataFrame) -> DataFrame:
    """Filter the output of :func:`with_click_columns` to valid clicks."""
    return decoded.filter(col("adjusted_timestamp").isNotNull())


def decode_clicks(messages: DataFrame) -> DataFrame:
    """Add the click columns and ``timestamp_hour``, dropping messages without a valid click."""
    return filter_valid_clicks(with_click_columns(messages))


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return invalid :func:`with_click_columns` rows with position, raw bytes and ``reason``."""
    return decoded.filter(col("adjusted_timestamp").isNull()).select(
        *POSITION_KEYS,
        "msg_key",
        "msg_value",
        "msg_timestamp",
        payloads.rejection_reason(col("msg_value")).alias("reason"),
        truncate_to_day(arrival_ms()),
    )


def encode_messages(clicks: DataFrame, topic: str) -> DataFrame:
    """Encode each click as a message, keyed by source file so a file stays in one partition."""
    return clicks.select(
        lit(topic).alias("topic"),
        col("file_no").cast("string").cast("binary").alias("msg_key"),
        payloads.encode_click().alias("msg_value"),
    )


def offset_ranges(
    messages: DataFrame, batch_keys: Sequence[str] = TOPIC_PARTITION_KEYS
) -> DataFrame:
    """Return each batch's topic, partition and offset range in the string map ``input_props``.

    ``untilOffset`` is exclusive. Pass all messages, including those without a valid click, or
    they would be read again after a restart.
    """
    entries = (
        (lit(key), col(name).cast("string")) for name, key in INPUT_PROPS.items()
    )
    ranges = messages.groupBy(*batch_keys).agg(
        F.min("msg_offset").alias("from_offset"),
        (F.max("msg_offset") + 1).alias("until_offset"),
    )
    return ranges.select(*batch_keys, create_map(*chain(*entries)).alias("input_props"))


def to_activity(
    clicks: DataFrame,
    ranges: DataFrame,
    batch_keys: Sequence[str] = TOPIC_PARTITION_KEYS,
) -> DataFrame:
    """Build hourly activity rows with their batch's ``input_props`` from :func:`offset_ranges`."""
    joined = clicks.join(ranges, list(batch_keys))
    return joined.select(
        "msg_offset", "timestamp_hour", *CLICK_TEXT_FIELDS, "input_props"
    )


def flatten_input_props(activity: DataFrame) -> DataFrame:
    """Flatten ``input_props`` into archive columns. Missing entries become null."""
    columns = {name: col("input_props")[key] for name, key in INPUT_PROPS.items()}
    columns["kafka_partition"] = columns["kafka_partition"].try_cast("bigint")
    return activity.withColumns(columns).drop("input_props")


def to_micro_batch_activity(
    messages: DataFrame, batch_ms: int = BATCH_INTERVAL_MS, apart_by: Sequence[str] = ()
) -> DataFrame:
    """Convert stored messages to activity rows, simulating micro-batches of ``batch_ms``.

    ``apart_by`` lists extra batch key columns: messages that differ in one never share a batch.
    """
    batch_keys = (*TOPIC_PARTITION_KEYS, "batch_no", *apart_by)
    batched = messages.withColumn("batch_no", time_slot_index(arrival_ms(), batch_ms))
    ranges = Materialized(offset_ranges(batched, batch_keys))
    return to_activity(decode_clicks(batched), ranges.lookup, batch_keys)


def parse_log_lines(log_lines: DataFrame) -> DataFrame:
    """Add each line's ``status`` and, for valid lines, its click columns and ``timestamp_hour``."""
    fields = col("_fields")
    valid_fields = when(col("status") == lines.STATUS_LOADED, fields)
    return (
        log_lines.withColumn("_fields", lines.split_line("line_text"))
        .withColumn("status", lines.get_line_status(fields))
        .withColumns(lines.click_from_fields(valid_fields))
        .select("*", truncate_to_hour())
        .drop("_fields")
    )
