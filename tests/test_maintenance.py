"""Tests for archive compaction, repair, retention and erasure."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import udf

from shoptrail.jobs import maintenance
from shoptrail.jobs.batch_layer import get_batch_table, run_batch_layer
from shoptrail.jobs.erasure import erase_visitors
from shoptrail.jobs.serving import VisitorSketches
from shoptrail.settings import changed_settings
from shoptrail.sources.archive import Archive
from shoptrail.sources.rewrites import RewritePendingError
from shoptrail.sources.workspace import BROADCAST_LIMIT_SETTING, Workspace
from tests.support.results import assert_rows, to_row_counter
from tests.support.rows import (
    ARCHIVE_ROW_SCHEMA,
    CLICK_SCHEMA,
    HOUR,
    MESSAGES,
    NOON,
    archived,
    make_click,
    frame,
    make_message,
)
from tests.support.storage import (
    SimulatedCrash,
    crash_while_swapping,
    data_files,
    meanwhile,
)
from tests.support.work import stages_run


@pytest.fixture
def workspace(spark):
    return Workspace(spark, "maintenance")


@pytest.fixture
def archive(spark, workspace):
    return Archive(
        spark, workspace.path("archive").removeprefix("file:"), workspace.remove
    )


@pytest.fixture
def fragmented(spark, archive):
    """Return an archive with two files in each of the hourly partitions 0 and ``NOON``."""
    for _ in range(2):
        archive.append(
            frame(
                spark, ARCHIVE_ROW_SCHEMA, [archived(0, page=None), *[archived()] * 2]
            )
        )
    return archive


def get_partition_path(archive, hour):
    return f"{archive.path}/topic=shop/kafka_partition=0/timestamp_hour={hour}"


def test_compaction_skips_recent_partitions_and_is_idempotent(fragmented):
    original_rows = to_row_counter(fragmented.read())
    recent_files = data_files(get_partition_path(fragmented, NOON))
    assert maintenance.compact(fragmented, before_hour=NOON) == 1
    assert maintenance.compact(fragmented, before_hour=NOON) == 0

    assert to_row_counter(fragmented.read()) == original_rows
    assert len(data_files(get_partition_path(fragmented, 0))) == 1
    assert data_files(get_partition_path(fragmented, NOON)) == recent_files


def test_compaction_splits_partition_above_target_size_evenly(spark, archive):
    for _ in range(3):
        archive.append(frame(spark, ARCHIVE_ROW_SCHEMA, [archived()] * 200))
    stored_bytes = sum(
        file.stat().st_size for file in Path(archive.path).rglob("part-*")
    )
    maintenance.compact(archive, target_file_bytes=stored_bytes // 2 + 1)

    rows_per_file = to_row_counter(archive.read(with_files=True), "file").values()
    assert len(rows_per_file) == 2
    assert sum(rows_per_file) == 600
    assert min(rows_per_file) > 200


def test_compaction_retry_recovers_from_crash_during_partition_swap(fragmented):
    original_rows = to_row_counter(fragmented.read())
    with crash_while_swapping(get_partition_path(fragmented, NOON)):
        maintenance.compact(fragmented)
    maintenance.compact(fragmented)

    assert to_row_counter(fragmented.read()) == original_rows
    assert len(data_files(fragmented.path)) == 2


def test_reads_fail_until_pending_rewrite_is_recovered(spark, fragmented, place):
    original_rows = to_row_counter(fragmented.read())
    output = get_batch_table(spark, place("batch"))
    with crash_while_swapping(get_partition_path(fragmented, NOON)):
        maintenance.compact(fragmented)
    readers = fragmented.read, fragmented.positions, fragmented.stream
    for read in (*readers, lambda: run_batch_layer(fragmented, output, as_of=0)):
        with pytest.raises(RewritePendingError):
            read()

    fragmented.append(
        frame(spark, ARCHIVE_ROW_SCHEMA, [archived(product="after the crash")])
    )
    fragmented.recover()
    assert to_row_counter(fragmented.read().filter("product = 'mug'")) == original_rows
    assert fragmented.read().count() == original_rows.total() + 1


@pytest.mark.parametrize("job", [maintenance.compact, maintenance.drop_reread_batches])
def test_rewrite_preserves_concurrently_appended_rows(spark, archive, job):
    for offsets in ((0, 9), (2, 3)):
        archive.append(frame(spark, ARCHIVE_ROW_SCHEMA, [archived(offsets=offsets)]))
    late_df = frame(spark, ARCHIVE_ROW_SCHEMA, [archived(offsets=(9, 10))])
    with meanwhile(lambda: archive.append(late_df)):
        job(archive)
    retained_df = archive.read().filter("from_offset != '2'")
    assert_rows(retained_df.select("until_offset"), [("9",), ("10",)])
    assert len(list(Path(archive.path).rglob("part-*"))) == 2


def test_replaced_files_are_retained_without_discard_callback(spark, fragmented):
    file_names = {file.name for file in Path(fragmented.path).rglob("part-*")}
    maintenance.compact(Archive(spark, fragmented.path))
    assert file_names < {
        file.name for file in Path(fragmented.path, "_replaced").rglob("part-*")
    }


def test_row_count_mismatch_aborts_compaction_without_replacing_files(fragmented):
    original_files = data_files(fragmented.path)
    original_write = fragmented._write
    with (
        patch.object(
            fragmented, "_write", lambda df, *args: original_write(df.limit(5), *args)
        ),
        pytest.raises(maintenance.RowCountMismatch),
    ):
        maintenance.compact(fragmented)
    assert data_files(fragmented.path) == original_files


def test_repair_drops_only_offset_ranges_contained_in_wider_range(spark, archive):
    retained_rows = [archived(0, (8, 100))] * 2 + [archived(HOUR, (90, 110))]
    replayed_rows = [archived(0, (8, 9)), archived(2 * HOUR, (9, 100))]
    archive.append(frame(spark, ARCHIVE_ROW_SCHEMA, retained_rows + replayed_rows))
    unaffected_files = data_files(get_partition_path(archive, HOUR))

    dropped_df = maintenance.drop_reread_batches(archive)
    assert_rows(dropped_df, [("shop", 0, 0, 1), ("shop", 0, 2 * HOUR, 1)])
    assert_rows(archive.read().select("until_offset"), [("100",), ("100",), ("110",)])
    assert data_files(get_partition_path(archive, HOUR)) == unaffected_files
    assert_rows(maintenance.drop_reread_batches(archive), [])


@pytest.fixture
def survivors(spark, archive):
    """Seed four partitions with replayed batches and return the rows that repair must retain."""
    partitions = [
        {"hour": hour, "topic": topic}
        for hour in (-HOUR, NOON)
        for topic in ("", "a/b")
    ]
    rows = [
        archived(offsets=offsets, product=product, **partition)
        for partition in partitions
        for offsets in (("08", 100), (8, 100), (9, 10))
        for product in (None, "", "mug")
    ]
    archive.append(frame(spark, ARCHIVE_ROW_SCHEMA, rows * 50))
    return to_row_counter(archive.read().filter("from_offset != '9'"))


def test_repair_does_not_shuffle_or_sort_retained_rows(spark, archive, survivors):
    single_task_settings = {"spark.sql.files.minPartitionNum": "1"}
    original_settings = spark.conf.getAll
    with changed_settings(spark, single_task_settings), stages_run(spark) as stages:
        maintenance.drop_reread_batches(archive)

    (write_stage,) = (
        stage for stage in stages if stage.rows_written == survivors.total()
    )
    assert sum(stage.rows_shuffled for stage in stages) < survivors.total() / 10
    # Each of the two lookups allocates one memory page; a sort would allocate a third.
    assert (
        write_stage.memory_bytes
        < 3 * spark._jsc.sc().env().memoryManager().pageSizeBytes()
    )
    assert to_row_counter(archive.read()) == survivors
    assert len(data_files(archive.path)) == 4
    assert spark.conf.getAll == original_settings


def test_repair_without_broadcast_writes_one_file_per_partition(
    spark, archive, survivors
):
    shuffle_join_settings = {
        BROADCAST_LIMIT_SETTING: "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with changed_settings(spark, shuffle_join_settings):
        maintenance.drop_reread_batches(archive)
    assert to_row_counter(archive.read()) == survivors
    assert len(data_files(archive.path)) == 4


def test_concurrent_append_completes_after_repair_finishes(
    spark, archive, survivors, tmp_path
):
    started_marker = tmp_path / "started"
    repaired_marker = tmp_path / "repaired"
    append_futures = []

    @udf("boolean")
    def wait_for_repair(_):
        started_marker.touch()
        # Time out to avoid a deadlock: with a single core, the repair has to wait for this task.
        deadline = time.monotonic() + 20
        while not repaired_marker.exists() and time.monotonic() < deadline:
            time.sleep(0.05)
        repaired_marker.touch()
        return True

    def start_append():
        blocking_df = spark.read.parquet(str(tmp_path / "late")).filter(
            wait_for_repair("page")
        )
        append_futures.append(pool.submit(archive.append, blocking_df))
        while not (started_marker.exists() or append_futures[0].done()):
            time.sleep(0.05)

    late_df = frame(
        spark,
        ARCHIVE_ROW_SCHEMA,
        [archived(n * HOUR, (100, 101)) for n in range(12)] * 3,
    )
    late_df.coalesce(1).write.parquet(str(tmp_path / "late"))
    with ThreadPoolExecutor(1) as pool, meanwhile(start_append):
        try:
            maintenance.drop_reread_batches(archive)
        finally:
            repaired_marker.touch()
        append_futures[0].result()
    assert to_row_counter(archive.read()) == survivors + to_row_counter(
        late_df, *archive.schema.names
    )


def test_repair_of_empty_archive_drops_nothing(archive):
    assert_rows(maintenance.drop_reread_batches(archive), [])


def test_backfill_fills_only_offset_gaps_and_is_idempotent(spark, archive):
    large_offset = 2**33
    archived_ranges = [(5, 10), (6, 7), (12, 13), (large_offset, large_offset + 1)]
    archive.append(
        frame(
            spark,
            ARCHIVE_ROW_SCHEMA,
            (archived(offsets=offsets) for offsets in archived_ranges),
        )
    )
    offsets = [4, 8, 10, 11, 12, 13, large_offset - 1, large_offset, large_offset + 1]
    messages_df = frame(
        spark, MESSAGES, (make_message(make_click(), offset) for offset in offsets)
    )

    recovered_df = maintenance.backfill_gaps(archive, messages_df)
    assert_rows(
        recovered_df.select("msg_offset", "from_offset", "until_offset"),
        [
            (10, "10", "12"),
            (11, "10", "12"),
            (13, "13", str(large_offset)),
            (large_offset - 1, "13", str(large_offset)),
        ],
    )
    assert_rows(maintenance.backfill_gaps(archive, messages_df), [])
    assert archive.read().count() == 8


def test_backfill_retry_recovers_from_crash_and_skips_expired_hours(spark, archive):
    archive.append(
        frame(
            spark,
            ARCHIVE_ROW_SCHEMA,
            [archived(offsets=(0, 1)), archived(offsets=(4, 5))],
        )
    )
    missing_messages = [
        make_message(make_click(hours * HOUR), offset=hours) for hours in (1, 2, 3)
    ]
    messages_df = frame(spark, MESSAGES, missing_messages)

    with crash_while_swapping(get_partition_path(archive, 3 * HOUR)):
        maintenance.backfill_gaps(archive, messages_df, from_hour=2 * HOUR)
    maintenance.backfill_gaps(archive, messages_df, from_hour=2 * HOUR)
    assert to_row_counter(archive.read(), "timestamp_hour") == {
        (NOON,): 2,
        (2 * HOUR,): 1,
        (3 * HOUR,): 1,
    }


def test_expiry_preserves_metrics_and_offsets(spark, archive, workspace):
    retired_topic_row = archived(0, (9, 10), topic="retired", visitor="v2")
    archive.append(
        frame(
            spark,
            ARCHIVE_ROW_SCHEMA,
            [archived(0, (1, 2)), retired_topic_row, archived(NOON)],
        )
    )
    unaffected_files = data_files(get_partition_path(archive, NOON))
    expired = maintenance.ExpiredHours(spark, workspace.path("expired"))

    with patch.object(archive, "rewrite", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        maintenance.expire_hours(archive, NOON, expired)
    maintenance.expire_hours(archive, NOON, expired)

    assert_rows(expired.figures.read(), [("mug", 0, 0, 0, 2, 2, 1)])
    assert_rows(archive.positions(), [("shop", 0, 2), ("retired", 0, 10)])
    assert len(data_files(archive.path)) == 1
    assert data_files(get_partition_path(archive, NOON)) == unaffected_files
    assert_rows(maintenance.expire_hours(archive, NOON, expired), [])


def test_backfill_between_expiry_runs_counts_each_click_once(spark, archive, workspace):
    hours = [NOON, 0, 0, NOON]
    messages_df = frame(
        spark,
        MESSAGES,
        (make_message(make_click(hour), n) for n, hour in enumerate(hours)),
    )
    rows_with_offset_gap = (archived(hours[n], (n, n + 1)) for n in (0, 1, 3))
    archive.append(frame(spark, ARCHIVE_ROW_SCHEMA, rows_with_offset_gap))
    expired = maintenance.ExpiredHours(spark, workspace.path("expired"))

    maintenance.expire_hours(archive, NOON, expired)
    assert_rows(
        maintenance.backfill_gaps(archive, messages_df).select("msg_offset"), [(2,)]
    )
    maintenance.expire_hours(archive, NOON, expired)
    assert_rows(
        expired.figures.read().select("page_view_count", "expiry_no"), [(1, 1), (1, 2)]
    )


def test_erasure_preserves_offsets_and_is_not_undone_by_backfill(
    spark, archive, workspace
):
    hour_visitor_pairs = [
        (0, "stays"),
        (HOUR, "goes"),
        (NOON, None),
        (NOON, "goes"),
        (2 * HOUR, "goes"),
    ]
    rows = [
        archived(hour, (n, n + 1), visitor=name)
        for n, (hour, name) in enumerate(hour_visitor_pairs)
    ]
    archive.append(frame(spark, ARCHIVE_ROW_SCHEMA, rows))
    counts = get_batch_table(spark, workspace.path("counts"), workspace.remove)
    sketches = VisitorSketches(spark, workspace.path("sketches"), workspace.remove)
    run_batch_layer(archive, counts, as_of=0)
    sketches.add(archive.read())
    unaffected_files = data_files(get_partition_path(archive, 0))

    requests_df = frame(
        spark,
        CLICK_SCHEMA,
        (make_click(visitor=v) for v in ("goes", "goes", "unknown", None)),
    )
    erased_df = erase_visitors(requests_df, archive, counts, sketches.table)
    assert_rows(erased_df, [("mug", hour, 1) for hour in (HOUR, 2 * HOUR, NOON)])
    assert_rows(erase_visitors(requests_df, archive, counts, sketches.table), [])

    assert_rows(counts.read(), [("mug", 0, 0, 0, 1), ("mug", NOON, 0, 0, 1)])
    assert_rows(sketches.estimates(), [("mug", 0, 1), ("mug", NOON, 0)])
    assert not any(
        b"goes" in file.read_bytes() for file in Path(archive.path).rglob("part-*")
    )
    assert data_files(get_partition_path(archive, 0)) == unaffected_files
    assert_rows(archive.positions(), [("shop", 0, 5)])
    retained_messages_df = frame(
        spark, MESSAGES, [make_message(make_click(HOUR, visitor="goes"), offset=1)]
    )
    assert_rows(maintenance.backfill_gaps(archive, retained_messages_df), [])
