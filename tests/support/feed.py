"""A file-backed topic producer that lets tests control micro-batch boundaries."""

from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shoptrail.sources.topics import FolderTopic
from shoptrail.streaming.arrivals import Arrivals
from tests.support.rows import MESSAGES, make_message


class TopicProducer:
    """Test producer that publishes one micro-batch per :meth:`send` or :meth:`arrive` call."""

    def __init__(self, spark, folder, start_at="earliest"):
        self._folder = Path(folder)
        (self._folder / "topic").mkdir(parents=True)
        self.topic = FolderTopic(
            spark, f"{folder}/topic", start_at=start_at, files_per_batch=1
        )
        self.arrivals = Arrivals(self.stream, grace_ms=0)
        self._offsets = count()

    def send(self, *messages):
        staging_path = self._folder / "draft.parquet"
        pq.write_table(pa.Table.from_pylist(list(messages), MESSAGES), staging_path)
        self.topic.admit([str(staging_path)])

    def arrive(self, arrival_time, *values):
        """Send values with the same broker timestamp, using the next sequential offsets."""
        self.send(
            *(
                make_message(value, next(self._offsets), arrival_time)
                for value in values
            )
        )

    def stream(self):
        return self.topic.stream()
