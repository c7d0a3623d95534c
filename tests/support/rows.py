"""Builders for synthetic clicks, messages and archive rows, as dicts and DataFrames."""

import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa

from shoptrail.functions.payloads import JSON_FIELD_NAMES
from shoptrail.schemas import CLICK_TEXT_FIELDS

SECOND = 1000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# 2024-03-16 12:00 UTC.
NOON = 1_710_590_400_000

_TEXT_FIELDS = [(name, pa.string()) for name in CLICK_TEXT_FIELDS]
_PARTITION_FIELDS = [("topic", pa.string()), ("kafka_partition", pa.int64())]

CLICK_SCHEMA = pa.schema(
    [("file_no", pa.int64()), ("adjusted_timestamp", pa.int64()), *_TEXT_FIELDS]
)
MESSAGES = pa.schema(
    [
        *_PARTITION_FIELDS,
        ("msg_offset", pa.int64()),
        ("msg_key", pa.binary()),
        ("msg_value", pa.binary()),
        ("msg_timestamp", pa.timestamp("us", "UTC")),
        ("timestamp_type", pa.int32()),
    ]
)
ARCHIVE_ROW_SCHEMA = pa.schema(
    [
        ("timestamp_hour", pa.int64()),
        *_TEXT_FIELDS,
        *_PARTITION_FIELDS,
        ("from_offset", pa.string()),
        ("until_offset", pa.string()),
    ]
)
LOG_LINE_SCHEMA = pa.schema(
    [("log_no", pa.int64()), ("line_no", pa.int64()), ("line_text", pa.string())]
)


def make_click(timestamp=NOON, action="page_view", **overrides):
    return {
        "file_no": 1,
        "adjusted_timestamp": timestamp,
        "referrer": "search",
        "action": action,
        "prev_page": "",
        "visitor": "v1",
        "page": "home",
        "product": "mug",
        **overrides,
    }


def encode_click(click):
    return json.dumps(
        {json_key: click[name] for name, json_key in JSON_FIELD_NAMES.items()}
    ).encode()


def make_message(value, offset=0, arrival=NOON, partition=0, topic="shop"):
    """Build a Kafka message row. ``value`` may be a click dict, raw bytes or None."""
    return {
        "topic": topic,
        "kafka_partition": partition,
        "msg_offset": offset,
        "msg_key": b"1",
        "msg_value": encode_click(value) if isinstance(value, dict) else value,
        "msg_timestamp": datetime.fromtimestamp(0, UTC)
        + timedelta(milliseconds=arrival),
        "timestamp_type": 1,
    }


def archived(hour=NOON, offsets=(0, 1), partition=0, topic="shop", **overrides):
    return {
        **make_click(**overrides),
        "timestamp_hour": hour,
        "topic": topic,
        "kafka_partition": partition,
        "from_offset": str(offsets[0]),
        "until_offset": str(offsets[1]),
    }


def frame(spark, schema, rows):
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), schema))
