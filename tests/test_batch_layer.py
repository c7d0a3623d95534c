"""Tests for the batch layer and the incrementally merged tables."""

import time
from pathlib import Path

import pytest

from shoptrail.jobs.batch_layer import get_batch_table, run_batch_layer
from shoptrail.jobs.serving import ServingCounts, VisitorSketches
from shoptrail.jobs.visitors import VisitorProfiles, count_without_crawlers
from shoptrail.sources.archive import Archive
from tests.support.results import assert_rows
from tests.support.rows import (
    ARCHIVE_ROW_SCHEMA,
    CLICK_SCHEMA,
    HOUR,
    MESSAGES,
    NOON,
    SECOND,
    archived,
    make_click,
    frame,
    make_message,
)
from tests.support.storage import crash_while_swapping, data_files


@pytest.fixture
def archive(spark, place):
    return Archive(spark, place("archive"))


@pytest.fixture
def output(spark, place):
    return get_batch_table(spark, place("batch"))


def test_lookback_window_is_inclusive_open_ended_and_prunes_old_partitions(
    spark, archive, output
):
    too_old = NOON - 7 * HOUR
    oldest = NOON - 6 * HOUR
    future = NOON + 99 * HOUR
    archive.append(
        frame(spark, ARCHIVE_ROW_SCHEMA, map(archived, [too_old, oldest, future]))
    )
    pruned_file = next(Path(archive.path).glob(f"*/*/timestamp_hour={too_old}/part-*"))
    pruned_file.write_text("made up for the test: reading this would fail")

    result = run_batch_layer(archive, output, as_of=NOON // SECOND)
    assert_rows(result.visitors, [("mug", oldest, 1), ("mug", future, 1)])
    assert_rows(output.read(), [("mug", oldest, 0, 0, 1), ("mug", future, 0, 0, 1)])
    next_second_result = run_batch_layer(archive, output, as_of=NOON // SECOND + 1)
    assert_rows(next_second_result.activity, [("mug", future, 0, 0, 1)])


def test_as_of_defaults_to_current_time(spark, archive, output):
    current_hour = int(time.time()) * SECOND // HOUR * HOUR
    archive.append(
        frame(
            spark,
            ARCHIVE_ROW_SCHEMA,
            map(archived, [current_hour, current_hour - 8 * HOUR]),
        )
    )
    assert_rows(run_batch_layer(archive, output).visitors, [("mug", current_hour, 1)])


def test_missing_archive_returns_empty_result(archive, output):
    assert_rows(run_batch_layer(archive, output).figures, [])
    assert_rows(output.read(), [])


def test_replace_mode_avoids_duplicates_and_preserves_other_partitions(
    spark, archive, output
):
    archive.append(frame(spark, ARCHIVE_ROW_SCHEMA, [archived(0), archived(NOON)]))
    run_batch_layer(archive, output, as_of=0, mode="replace")
    unaffected_files = data_files(f"{output.path}/timestamp_hour=0")
    archive.append(frame(spark, ARCHIVE_ROW_SCHEMA, [archived(0), archived(NOON)]))
    run_batch_layer(archive, output, as_of=NOON // SECOND, mode="replace")

    assert_rows(output.read(), [("mug", 0, 0, 0, 1), ("mug", NOON, 0, 0, 2)])
    assert data_files(f"{output.path}/timestamp_hour=0") == unaffected_files


def test_batch_runs_register_input_view_without_leaking_resources(
    spark, archive, output
):
    def get_resource_usage():
        scratch_dirs = Path(spark.conf.get("spark.checkpoint.dir")).glob("*/scratch-*")
        return set(scratch_dirs), spark.sparkContext._jsc.getPersistentRDDs().size()

    archive.append(
        frame(spark, ARCHIVE_ROW_SCHEMA, [archived(0), archived(NOON, (3, 4))])
    )
    run_batch_layer(archive, output, as_of=0)
    baseline_usage = get_resource_usage()
    for hours in (1, 2):
        run_batch_layer(archive, output, as_of=NOON // SECOND, look_back_hours=hours)
    assert get_resource_usage() == baseline_usage
    activity_df = spark.sql("SELECT page, topic, until_offset FROM activity")
    assert_rows(activity_df, [("home", "shop", "4")])


def test_serving_counts_merge_messages_exactly_once_across_crash_and_retries(
    spark, place
):
    counts = ServingCounts(spark, place("serving"))
    counts.load_archive(
        frame(spark, ARCHIVE_ROW_SCHEMA, [archived(), archived(product=None)])
    )
    products = ["archived already", None, "new", "new"]
    messages = [
        make_message(make_click(product=name), offset)
        for offset, name in enumerate(products)
    ]
    with crash_while_swapping(place(f"serving/counts/timestamp_hour={NOON}")):
        counts.merge_messages(frame(spark, MESSAGES, messages[:3]))
    for _ in range(2):
        counts.merge_messages(frame(spark, MESSAGES, messages))

    assert_rows(
        counts.read().select("product", "page_view_count", "layer"),
        [("mug", 1, "batch"), (None, 2, "both"), ("new", 2, "speed")],
    )


def test_sketches_deduplicate_visitors_across_merges(spark, place):
    sketches = VisitorSketches(spark, place("sketches"))
    sketches.add(
        frame(
            spark, ARCHIVE_ROW_SCHEMA, [archived(product=None), archived(visitor=None)]
        )
    )
    second_batch = [archived(product=None), archived(product=None, visitor="v2")]
    sketches.add(frame(spark, ARCHIVE_ROW_SCHEMA, second_batch))
    assert_rows(sketches.estimates(), [(None, NOON, 2), ("mug", NOON, 0)])


def test_profile_merge_is_idempotent_and_keeps_latest_product(spark, place):
    profiles = VisitorProfiles(spark, place("profiles"))
    profiles.merge_load(
        frame(
            spark,
            CLICK_SCHEMA,
            [make_click(5, product="b"), make_click(5, product="a")],
        ),
        1,
    )
    late_clicks = [
        make_click(1, "purchase", product="z"),
        make_click(9, product=None),
        make_click(3, visitor=""),
    ]
    for _ in range(2):
        profiles.merge_load(frame(spark, CLICK_SCHEMA, late_clicks), 2)
    assert_rows(
        profiles.read(), [("v1", 1, 9, 4, 1, 0, 3, "b"), ("", 3, 3, 1, 0, 0, 1, "mug")]
    )


@pytest.mark.parametrize("order", [(1, 2, 3), (3, 2, 3, 1, 2)])
def test_profiles_are_independent_of_load_order_and_compaction(spark, place, order):
    profiles = VisitorProfiles(spark, place("profiles"), loads_per_fold=2)
    loads = {
        1: [make_click(1, "purchase"), make_click(1, visitor="v2")],
        2: [make_click(2)],
        3: [make_click(3)],
    }
    for load_no in order:
        profiles.merge_load(frame(spark, CLICK_SCHEMA, loads[load_no]), load_no)
    assert_rows(
        profiles.read(),
        [("v1", 1, 3, 3, 1, 0, 2, "mug"), ("v2", 1, 1, 1, 0, 0, 1, "mug")],
    )


def test_incremental_load_writes_only_affected_visitors(spark, place):
    profiles = VisitorProfiles(spark, place("profiles"))
    profiles.merge_load(
        frame(spark, CLICK_SCHEMA, (make_click(visitor=f"v{n}") for n in range(99))), 0
    )
    profiles.fold()
    original_files = data_files(place("profiles"))
    profiles.merge_load(frame(spark, CLICK_SCHEMA, [make_click()]), 1)
    assert original_files.items() < data_files(place("profiles")).items()
    assert (spark.read.parquet(place("profiles")).count(), profiles.read().count()) == (
        100,
        99,
    )


def test_only_non_null_visitors_above_threshold_are_crawlers(spark, place):
    clicks = [
        *[make_click(visitor="at the limit")] * 20,
        *[make_click(visitor="crawler")] * 21,
        *[make_click(visitor=None)] * 30,
        make_click(0, visitor="crawler"),
    ]
    counts_df = count_without_crawlers(
        frame(spark, CLICK_SCHEMA, clicks), place("crawlers")
    )
    assert_rows(counts_df, [("mug", NOON, 0, 0, 50, 21), ("mug", 0, 0, 0, 0, 1)])
    assert_rows(spark.read.parquet(place("crawlers")), [("crawler", 21, 1)])
