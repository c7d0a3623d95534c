"""Tests for the speed layer across shutdowns, failures and idle periods."""

import threading
import time

import pytest
from pyspark.sql.functions import udf
from pyspark.sql.streaming import StreamingQueryListener

from shoptrail.operators.offsets import folder_offset_ranges
from shoptrail.sources.archive import Archive
from shoptrail.streaming.runtime import processing_time_trigger, fan_out
from tests.support.results import assert_rows
from tests.support.rows import (
    ARCHIVE_ROW_SCHEMA,
    MESSAGES,
    archived,
    make_click,
    frame,
    make_message,
)
from tests.support.storage import data_files


class BlockingListener(StreamingQueryListener):
    """Listener that blocks progress events for all other listeners until released."""

    def __init__(self):
        self.released = threading.Event()

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        self.released.wait()

    def onQueryTerminated(self, event):
        pass


@pytest.fixture
def stuck_listener(spark):
    listener = BlockingListener()
    spark.streams.addListener(listener)
    yield
    spark.streams.removeListener(listener)
    listener.released.set()


@pytest.fixture
def archive(spark, place):
    return Archive(spark, place("archive"))


def test_positions_from_folder_offset_ranges_match_positions_from_rows(spark, archive):
    def get_positions_from_ranges():
        return archive.positions(folder_offset_ranges(archive.read(), "rows"))

    assert_rows(get_positions_from_ranges(), [])
    valid_rows = [
        archived(offsets=(8, 9)),
        *[archived(offsets=(9, 10))] * 2,
        archived(0, (0, 2)),
    ]
    # Synthetic rows with invalid offsets.
    invalid_rows = [
        archived(offsets=("", 3), topic=""),
        archived(partition=1) | {"until_offset": None},
    ]
    archive.append(frame(spark, ARCHIVE_ROW_SCHEMA, valid_rows + invalid_rows))
    archive.save_ranges(
        frame(spark, ARCHIVE_ROW_SCHEMA, [archived(offsets=(5, 7), topic="retired")])
    )
    for positions in (archive.positions(), get_positions_from_ranges()):
        assert_rows(
            positions,
            [("shop", 0, 10), ("", 0, 3), ("shop", 1, None), ("retired", 0, 7)],
        )


def test_fan_out_materializes_batch_once_before_running_consumers(spark):
    rows_computed = spark.sparkContext.accumulator(0)
    observed = []
    counting_udf = udf(
        lambda _: rows_computed.add(1) is None, "boolean"
    ).asNondeterministic()

    def record_counts(batch_df, _batch_id):
        observed.append((rows_computed.value, batch_df.count()))

    fan_out([record_counts, record_counts])(
        spark.range(50).filter(counting_udf("id")), 0
    )
    assert (observed, rows_computed.value) == ([(50, 50)] * 2, 50)
