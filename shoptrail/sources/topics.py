"""Message topics backed by a Kafka cluster or by a directory of files that emulates one."""

import json
import time
from collections import defaultdict
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from typing import Literal, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from shoptrail.operators.offsets import end_positions, unread_messages
from shoptrail.schemas import MESSAGE_SCHEMA, TOPIC_PARTITION_KEYS
from shoptrail.sources import files
from shoptrail.sources.tables import empty_frame
from shoptrail.sources.workspace import Workspace

# The next offset to read, keyed by topic name and partition number.
Offsets = dict[tuple[str, int], int]
StartingOffsets = Literal["earliest", "latest"]

# Consumer option names used by Spark's Kafka source.
MAX_OFFSETS_OPTION = "maxOffsetsPerTrigger"
GROUP_ID_OPTION = "kafka.group.id"

_KAFKA_PACKAGE = "org.apache.kafka"
_CLIENT_PREFIX = "kafka."
_METADATA_CONSUMER_CONFIG = {
    "enable.auto.commit": "false",
    "allow.auto.create.topics": "false",
    "key.deserializer": f"{_KAFKA_PACKAGE}.common.serialization.ByteArrayDeserializer",
    "value.deserializer": f"{_KAFKA_PACKAGE}.common.serialization.ByteArrayDeserializer",
}

# Object stores set their own mtimes at this resolution. Waiting this long keeps batches ordered.
_MTIME_RESOLUTION_SECONDS = 1

# Decoding costs far more than reading, so use small row groups to split files across many tasks.
_ROW_GROUP_BYTES = 4 << 20


def collect_offsets(positions_df: DataFrame) -> Offsets:
    """Collect the next offset of each topic partition, for use as a reader's starting offsets."""
    rows = positions_df.select(*TOPIC_PARTITION_KEYS, "next_offset").collect()
    return {(topic, partition): offset for topic, partition, offset in rows}


def offsets_to_json(offsets: Offsets) -> str:
    """Serialize offsets in the format of the Kafka source's ``startingOffsets`` option."""
    by_topic = defaultdict(dict)
    for (topic, partition), offset in sorted(offsets.items()):
        by_topic[topic][partition] = offset
    return json.dumps(by_topic)


def offsets_from_json(text: str) -> Offsets:
    """Parse offsets serialized by :func:`offsets_to_json`."""
    return {
        (topic, int(partition)): offset
        for topic, partitions in json.loads(text).items()
        for partition, offset in partitions.items()
    }


class Topic(Protocol):
    """A message source and sink. Reads return DataFrames that follow ``MESSAGE_SCHEMA``."""

    spark: SparkSession

    def default_offsets(self) -> Offsets:
        """Return the starting offsets for a reader with no saved position."""

    def read(self) -> DataFrame:
        """Read all retained messages."""

    def stream(self, offsets: Offsets | None = None) -> DataFrame:
        """Stream messages starting at ``offsets``, or at the default offsets if omitted."""

    def publish(self, messages_df: DataFrame) -> None:
        """Publish rows with ``topic``, ``msg_key`` and ``msg_value`` columns."""


@dataclass(frozen=True)
class KafkaTopic:
    """Topics on a Kafka cluster. Requires Spark's ``spark-sql-kafka`` package.

    ``names`` lists the topics to subscribe to; their partitions are discovered from the brokers.
    ``options`` holds consumer settings, such as authentication or a batch limit, and is passed to
    the connector unchanged.
    """

    spark: SparkSession
    servers: str
    names: Sequence[str] = ()
    start_at: StartingOffsets = "latest"
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def default_offsets(self) -> Offsets:
        """Fetch each partition's current beginning or end offset, depending on ``start_at``."""
        consumer_config = {
            name.removeprefix(_CLIENT_PREFIX): value
            for name, value in self._subscription().items()
            if name.startswith(_CLIENT_PREFIX)
        }
        partition_cls = getattr(
            self.spark._jvm, f"{_KAFKA_PACKAGE}.common.TopicPartition"
        )
        consumer_cls = getattr(
            self.spark._jvm, f"{_KAFKA_PACKAGE}.clients.consumer.KafkaConsumer"
        )
        with closing(
            consumer_cls(consumer_config | _METADATA_CONSUMER_CONFIG)
        ) as consumer:
            partitions = {
                (name, partition_info.partition()): partition_cls(
                    name, partition_info.partition()
                )
                for name in self.names
                for partition_info in consumer.partitionsFor(name)
            }
            fetch_offsets = (
                consumer.endOffsets
                if self.start_at == "latest"
                else consumer.beginningOffsets
            )
            offsets = fetch_offsets(list(partitions.values()))
            return {key: offsets[partition] for key, partition in partitions.items()}

    def read(self) -> DataFrame:
        reader = self.spark.read.format(self.connector).options(**self._subscription())
        return self._as_messages(reader.option("startingOffsets", "earliest").load())

    def stream(self, offsets: Offsets | None = None) -> DataFrame:
        overrides = offsets or {}
        defaults = self.default_offsets()
        starting_offsets = offsets_to_json(
            {key: overrides.get(key, offset) for key, offset in defaults.items()}
        )
        reader = self.spark.readStream.format(self.connector).options(
            **self._subscription()
        )
        return self._as_messages(
            reader.option("startingOffsets", starting_offsets).load()
        )

    def publish(self, messages_df: DataFrame) -> None:
        """Publish messages, requiring acknowledgment from all in-sync replicas."""
        records_df = messages_df.selectExpr(
            "topic", "msg_key AS key", "msg_value AS value"
        )
        writer = records_df.write.format(self.connector).options(**self._connection())
        writer.option("kafka.acks", "all").mode("append").save()

    def _connection(self) -> dict[str, str]:
        return {**self.options, "kafka.bootstrap.servers": self.servers}

    def _subscription(self) -> dict[str, str]:
        if not self.names:
            raise ValueError("name at least one topic to read")
        return {**self._connection(), "subscribe": ",".join(self.names)}

    @staticmethod
    def _as_messages(records_df: DataFrame) -> DataFrame:
        return records_df.select(
            "topic",
            col("partition").cast("bigint").alias("kafka_partition"),
            col("offset").alias("msg_offset"),
            col("key").alias("msg_key"),
            col("value").alias("msg_value"),
            col("timestamp").alias("msg_timestamp"),
            col("timestampType").alias("timestamp_type"),
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of Parquet files, for replays and running without a broker.

    Reads return messages from the topics in ``names``, or from all topics by default. Streams
    consume files in the order they were added, ``files_per_batch`` at a time. The only supported
    consumer setting in ``options`` is ``maxOffsetsPerTrigger``. It overrides that file count based
    on the file with the most unread messages at startup, and never splits a file. Only one
    publisher may write at a time.
    """

    spark: SparkSession
    path: str
    partitions: int = 4
    start_at: StartingOffsets = "earliest"
    files_per_batch: int | None = None
    names: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)

    def default_offsets(self) -> Offsets:
        return (
            collect_offsets(end_positions(self.read()))
            if self.start_at == "latest"
            else {}
        )

    def read(self) -> DataFrame:
        if not files.exists(self.spark, self.path):
            return empty_frame(self.spark, MESSAGE_SCHEMA)
        return self._subscribed(
            self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)
        )

    def stream(self, offsets: Offsets | None = None) -> DataFrame:
        files.make_folder(self.spark, self.path)
        offsets = self.default_offsets() if offsets is None else offsets
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA)
        if files_per_batch := self._files_per_batch(offsets):
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return self._from(offsets, self._subscribed(reader.parquet(self.path)))

    def _subscribed(self, messages_df: DataFrame) -> DataFrame:
        return (
            messages_df.filter(col("topic").isin(*self.names))
            if self.names
            else messages_df
        )

    def _from(self, offsets: Offsets, messages_df: DataFrame) -> DataFrame:
        if not offsets:
            return messages_df
        columns = [*zip(*offsets), list(offsets.values())]
        positions = pa.table(columns, names=[*TOPIC_PARTITION_KEYS, "next_offset"])
        # Safe to broadcast: one row per topic partition, already held in driver memory.
        return unread_messages(
            messages_df, broadcast(self.spark.createDataFrame(positions))
        )

    def _files_per_batch(self, offsets: Offsets) -> int | None:
        if MAX_OFFSETS_OPTION not in self.options:
            return self.files_per_batch
        unread_df = self._from(offsets, self.read().select("*", "_metadata.file_name"))
        (max_messages_per_file,) = (
            unread_df.groupBy("file_name").count().agg(F.max("count")).first()
        )
        return (
            max(1, int(self.options[MAX_OFFSETS_OPTION]) // max_messages_per_file)
            if max_messages_per_file
            else 1
        )

    def publish(self, messages_df: DataFrame) -> None:
        """Store messages as a broker would: hash-partitioned by key, with increasing offsets.

        Each task assigns its own offsets, which avoids a shuffle but leaves offset gaps.
        """
        first_offset = max(
            collect_offsets(end_positions(self.read())).values(), default=0
        )
        records_df = messages_df.select(
            "topic",
            pmod(xxhash64("msg_key"), self.partitions).alias("kafka_partition"),
            (monotonically_increasing_id() + first_offset).alias("msg_offset"),
            "msg_key",
            "msg_value",
            current_timestamp().alias("msg_timestamp"),
            lit(1).alias("timestamp_type"),
        )
        with Workspace(
            self.spark, "publish", parent=f"{self.path}/_incoming"
        ) as staging:
            self.admit(write_message_files(records_df, staging.path("messages")))

    def admit(self, message_files: Sequence[str]) -> None:
        """Move fully written message files into the topic, ordered after all existing files.

        Spark's file source orders files by modification time, so each file gets a strictly
        increasing modification time and a name that sorts in the same order.
        """
        # Moving into a missing directory falls back to a copy, which resets the modification time.
        files.make_folder(self.spark, self.path)
        stems = (
            name.partition(".")[0] for name in files.list_names(self.spark, self.path)
        )
        latest_mtime_ms = max(
            (int(stem) for stem in stems if stem.isdigit()), default=0
        )
        first_mtime_ms = max(latest_mtime_ms + 1, time.time_ns() // 1_000_000)
        for mtime_ms, source_path in enumerate(message_files, start=first_mtime_ms):
            target_path = f"{self.path}/{mtime_ms:015d}.parquet"
            files.move(self.spark, source_path, target_path, stamp_ms=mtime_ms)
        if message_files and files.modified_ms(self.spark, target_path) != mtime_ms:
            time.sleep(_MTIME_RESOLUTION_SECONDS)


def write_message_files(
    messages_df: DataFrame, folder: str, max_messages_per_file: int = 0
) -> list[str]:
    """Write messages to a new directory and return the file paths in DataFrame row order.

    Each file holds at most ``max_messages_per_file`` messages; 0 means no limit.
    """

    def parse_part_file_name(name: str) -> tuple[int, int]:
        _, task_id, *_, file_counter = name.partition(".")[0].split("-")
        return int(task_id), int(file_counter.removeprefix("c"))

    options = {
        "parquet.block.size": _ROW_GROUP_BYTES,
        "maxRecordsPerFile": max_messages_per_file,
    }
    messages_df.write.options(**options).parquet(folder)
    names = [
        n
        for n in files.list_names(messages_df.sparkSession, folder)
        if n.startswith("part-")
    ]
    return [f"{folder}/{name}" for name in sorted(names, key=parse_part_file_name)]
