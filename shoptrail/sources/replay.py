"""Replay stored messages as a stream, to rebuild results or test a job on real traffic."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import batched, islice
from typing import Self

from pyspark.sql import DataFrame

from shoptrail.schemas import POSITION_KEYS, TOPIC_PARTITION_KEYS
from shoptrail.sources.topics import FolderTopic, StartingOffsets, write_message_files
from shoptrail.sources.workspace import Workspace

# Jobs that use broker timestamps need arrival order; jobs that track offsets need offset order.
ARRIVAL_ORDER = ("msg_timestamp", *POSITION_KEYS)
OFFSET_ORDER = ("msg_offset", *TOPIC_PARTITION_KEYS)

DEFAULT_BATCHES = 3


class Replay:
    """Split stored messages into ordered batches and deliver them to ``topic`` on demand.

    Range partitioning produces evenly sized files even when traffic is skewed toward one partition
    or timestamp. A nonzero ``file_messages`` also caps the number of messages per file. The files
    are cleaned up when the ``with`` block exits.
    """

    def __init__(
        self,
        messages_df: DataFrame,
        order: Sequence[str],
        batches: int = DEFAULT_BATCHES,
        start_at: StartingOffsets = "earliest",
        file_messages: int = 0,
    ):
        spark = messages_df.sparkSession
        num_input_partitions = messages_df.rdd.getNumPartitions()
        partitions_per_batch = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(num_input_partitions / batches),
        )
        self._workspace = Workspace(spark, "replay")
        partitioned_df = messages_df.repartitionByRange(
            batches * partitions_per_batch, *order
        )
        message_files = write_message_files(
            (
                partitioned_df.sortWithinPartitions(*order)
                if file_messages
                else partitioned_df
            ),
            self._workspace.path("waiting"),
            file_messages,
        )
        files_per_batch = max(1, math.ceil(len(message_files) / batches))
        self._waiting = batched(message_files, files_per_batch)
        self.topic = FolderTopic(
            spark,
            self._workspace.path("topic"),
            start_at=start_at,
            files_per_batch=files_per_batch,
        )

    def deliver(self, batches: int | None = None) -> None:
        """Deliver the given number of batches to the topic, or all remaining ones by default."""
        for message_files in islice(self._waiting, batches):
            self.topic.admit(message_files)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._workspace.release()


@contextmanager
def replayed(
    messages_df: DataFrame, order: Sequence[str], batches: int = DEFAULT_BATCHES
) -> Iterator[FolderTopic]:
    """Yield a temporary topic preloaded with all messages in ``messages_df``."""
    with Replay(messages_df, order, batches) as replay:
        replay.deliver()
        yield replay.topic
