"""Tests for folder topics, replays and Kafka connector options. No broker is required."""

import json
from itertools import chain, pairwise
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.types import StructType

from shoptrail.operators.ingest import encode_messages
from shoptrail.schemas import MESSAGE_SCHEMA
from shoptrail.sources import files
from shoptrail.sources.replay import OFFSET_ORDER, Replay, replayed
from shoptrail.sources.topics import (
    MAX_OFFSETS_OPTION,
    GROUP_ID_OPTION,
    FolderTopic,
    KafkaTopic,
    offsets_from_json,
    offsets_to_json,
)
from shoptrail.streaming.runtime import AVAILABLE_NOW_TRIGGER, await_all, start_query
from tests.support.rows import CLICK_SCHEMA, MESSAGES, make_click, frame, make_message

KAFKA_CONSUMER_CLASS = "org.apache.kafka.clients.consumer.KafkaConsumer"
KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)


class RecordingReader:
    """Fake reader that records the options set on it."""

    def __init__(self, records):
        self.given = {}
        self.load = lambda: records

    def options(self, **options):
        self.given |= options
        return self

    def option(self, key, value):
        return self.options(**{key: value})

    def format(self, name):
        return self.options(format=name)


@pytest.fixture
def shuffled_messages(spark):
    return frame(
        spark, MESSAGES, (make_message(b"", offset * 7 % 90) for offset in range(90))
    )


def test_offsets_round_trip_through_json():
    offsets = {("shop", 0): 2**40, ("shop", 10): 1, ('odd "name"', 0): 0}
    assert offsets_from_json(offsets_to_json(offsets)) == offsets


def make_mock_kafka_session(reader, end_offsets):
    """Return a mock session whose Kafka consumer reports the given partitions and end offsets."""
    consumer = Mock()
    consumer.partitionsFor = lambda name: [
        Mock(**{"partition.return_value": partition})
        for topic, partition in end_offsets
        if topic == name
    ]
    consumer.endOffsets = lambda partitions: {
        key: end_offsets[key] for key in partitions
    }
    jvm = SimpleNamespace()
    setattr(jvm, "org.apache.kafka.common.TopicPartition", lambda *key: key)
    setattr(jvm, KAFKA_CONSUMER_CLASS, Mock(return_value=consumer))
    return Mock(readStream=reader, _jvm=jvm)


def test_kafka_subscribes_by_name_and_starts_unknown_partitions_at_latest_offset(spark):
    reader = RecordingReader(spark.createDataFrame([], KAFKA_RECORD_SCHEMA))
    end_offsets = {("shop", 0): 7, ("shop", 1): 20, ("app", 0): 3, ("other", 0): 1}
    session = make_mock_kafka_session(reader, end_offsets)
    options = {GROUP_ID_OPTION: "counting", MAX_OFFSETS_OPTION: "500"}
    topic = KafkaTopic(session, "broker:9092", ["shop", "app"], options=options)
    messages = topic.stream({("shop", 1): 10, ("retired", 0): 5})

    starting_offsets = json.loads(reader.given.pop("startingOffsets"))
    assert starting_offsets == {"shop": {"0": 7, "1": 10}, "app": {"0": 3}}
    assert reader.given == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.group.id": "counting",
        "maxOffsetsPerTrigger": "500",
        "subscribe": "shop,app",
    }
    assert messages.schema == StructType.fromDDL(MESSAGE_SCHEMA)
    consumer_class = getattr(session._jvm, KAFKA_CONSUMER_CLASS)
    assert consumer_class.call_args.args[0]["bootstrap.servers"] == "broker:9092"
    consumer_class.return_value.close.assert_called_once()


def test_kafka_publish_sets_acks_to_all(spark):
    messages = encode_messages(frame(spark, CLICK_SCHEMA, [make_click()]), "shop")
    with patch.object(
        DataFrameWriter, "option", autospec=True, side_effect=DataFrameWriter.option
    ) as mock_option:
        KafkaTopic(spark, "broker:9092", connector="noop").publish(messages)
    writer, *setting = mock_option.call_args.args
    assert setting == ["kafka.acks", "all"]
    assert writer._df.dtypes == [
        ("topic", "string"),
        ("key", "binary"),
        ("value", "binary"),
    ]


def test_folder_topic_partitions_by_key_and_assigns_increasing_offsets(spark, place):
    topic = FolderTopic(spark, place("topic"))
    clicks = frame(spark, CLICK_SCHEMA, (make_click(file_no=n % 5) for n in range(40)))
    topic.publish(encode_messages(clicks, "shop"))
    first_offsets = {row.msg_offset for row in topic.read().collect()}
    topic.publish(encode_messages(clicks, "shop"))

    stored = topic.read().collect()
    second_offsets = {row.msg_offset for row in stored} - first_offsets
    assert len(first_offsets) == len(second_offsets) == 40
    assert max(first_offsets) < min(second_offsets)
    assert len({(row.msg_key, row.kafka_partition) for row in stored}) == 5


def test_folder_topic_streams_subscribed_topics_in_order_within_batch_limit(
    spark, place
):
    messages = [
        make_message(b"", n, topic=name) for n in range(30) for name in ("shop", "Shop")
    ]
    batches = []
    with Replay(
        frame(spark, MESSAGES, messages), OFFSET_ORDER, batches=1, file_messages=4
    ) as replay:
        replay.deliver()
        topic = FolderTopic(
            spark, replay.topic.path, names=["shop"], options={MAX_OFFSETS_OPTION: "9"}
        )
        writer = topic.stream({("shop", 0): 5}).writeStream.foreachBatch(
            lambda batch_df, _: batches.append(
                sorted(row.msg_offset for row in batch_df.collect())
            )
        )
        await_all(
            start_query(spark, writer, place("checkpoint"), AVAILABLE_NOW_TRIGGER)
        )
    assert list(chain.from_iterable(batches)) == list(range(5, 30))
    assert max(map(len, batches)) <= 9


def test_replayed_files_are_ordered_by_modification_time(shuffled_messages):
    with replayed(shuffled_messages, OFFSET_ORDER) as topic:
        sorted_files = sorted(
            Path(topic.path.removeprefix("file:")).glob("[0-9]*.parquet")
        )
        assert all(
            file.stat().st_mtime_ns // 10**6 == int(file.stem) for file in sorted_files
        )
        offsets_per_file = [
            sorted(pq.read_table(file)["msg_offset"].to_pylist())
            for file in sorted_files
        ]
    assert list(chain.from_iterable(offsets_per_file)) == list(range(90))


def test_replay_delivers_batches_on_demand(shuffled_messages):
    with Replay(shuffled_messages, OFFSET_ORDER, batches=3) as replay:
        counts = [replay.topic.read().count()]
        for _ in range(3):
            replay.deliver(batches=1)
            counts.append(replay.topic.read().count())
    assert (counts[0], counts[-1]) == (0, 90)
    assert all(before < after for before, after in pairwise(counts))


def test_replay_sleeps_per_batch_when_storage_controls_modification_times(
    shuffled_messages,
):
    with (
        Replay(shuffled_messages, OFFSET_ORDER, batches=2) as replay,
        patch.object(files, "modified_ms", return_value=0),
        patch("shoptrail.sources.topics.time") as mock_time,
    ):
        mock_time.time_ns.return_value = 10**18
        replay.deliver()
    assert mock_time.sleep.call_count == 2
