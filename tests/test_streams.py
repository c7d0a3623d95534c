"""Tests for stateful streams at window boundaries, using explicit micro-batches and restarts."""

import time
from pathlib import Path

import pytest

from shoptrail.streaming import carts, expiry, resends, serving, visits
from shoptrail.streaming.arrivals import LateMessageRouter, late_messages_table
from shoptrail.streaming.closed_hours import ClosedHours
from shoptrail.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    await_all,
    processing_time_trigger,
    for_each_batch,
    start_query,
)
from tests.support.feed import TopicProducer
from tests.support.results import assert_rows, to_row_counter
from tests.support.rows import DAY, HOUR, MINUTE, NOON, SECOND, make_click, make_message
from tests.support.storage import data_files, delete_last_commit
from tests.support.work import stages_run

IDLE_TIMEOUT_MS = 2 * HOUR
HEARTBEAT_PAYLOAD = b"holds no click, but tells the time"


@pytest.fixture
def feed(spark, place):
    return TopicProducer(spark, place("feed"))


@pytest.fixture
def checkpoint(place):
    return place("checkpoint")


@pytest.fixture
def catch_up(feed, checkpoint):
    """Provide a function that runs a table-writing job on the whole feed and returns its query."""

    def run(start_job, table, source=feed.arrivals, **options):
        query = start_job(source, table, checkpoint, AVAILABLE_NOW_TRIGGER, **options)
        await_all(query)
        return query

    return run


@pytest.fixture
def stragglers(spark, place):
    return late_messages_table(spark, place("stragglers"))


@pytest.fixture
def through_gate(feed, stragglers, place):
    """Provide a function that routes the whole feed (10s grace period) and returns the arrivals."""

    def run():
        router = LateMessageRouter(
            feed.stream(), stragglers, place("gate"), 10 * SECOND, AVAILABLE_NOW_TRIGGER
        )
        await_all(router.query)
        return router.arrivals

    return run


def get_state_row_count(query):
    return query.lastProgress.stateOperators[0].numRowsTotal


def test_stateful_query_batches_are_written_with_adaptive_execution(
    spark, feed, checkpoint
):
    observed = []

    def record_batch(batch_df, _batch_id):
        observed.append(
            (
                batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled"),
                to_row_counter(batch_df),
            )
        )

    feed.arrive(NOON, HEARTBEAT_PAYLOAD)
    feed.arrive(NOON, HEARTBEAT_PAYLOAD)
    writer = for_each_batch(
        feed.stream().groupBy("topic").count(), record_batch
    ).outputMode("update")
    await_all(start_query(spark, writer, checkpoint, AVAILABLE_NOW_TRIGGER))
    assert observed == [("true", {("shop", 1): 1}), ("true", {("shop", 2): 1})]


def test_state_expires_only_after_idle_timeout_is_exceeded(
    spark, place, feed, checkpoint, catch_up
):
    expired = expiry.expired_lifetimes_table(spark, place("expired"))
    feed.arrive(NOON, make_click())
    feed.arrive(NOON + IDLE_TIMEOUT_MS, make_click(action="wishlist"))
    catch_up(expiry.start_expiring_counts, expired)
    reactivated_at = NOON + 2 * IDLE_TIMEOUT_MS + 1
    feed.arrive(reactivated_at, make_click(action="purchase"))
    feed.arrive(reactivated_at + IDLE_TIMEOUT_MS, HEARTBEAT_PAYLOAD)
    query = catch_up(expiry.start_expiring_counts, expired)

    assert_rows(
        expiry.read_lifetimes(expired, checkpoint),
        [
            ("mug", NOON, NOON, NOON + IDLE_TIMEOUT_MS, 0, 0, 1, True),
            ("mug", NOON, reactivated_at, reactivated_at, 1, 0, 0, False),
        ],
    )
    assert get_state_row_count(query) == 1, "only the second life"


def test_closed_hour_is_written_once_and_late_clicks_are_stored_separately(
    spark, place, feed, checkpoint
):
    hours = ClosedHours(spark, place("hours"))
    close_time = NOON + 3 * HOUR

    def run():
        queries = hours.start(feed.arrivals, checkpoint, AVAILABLE_NOW_TRIGGER)
        await_all(*queries)
        return queries[0]

    feed.arrive(close_time - 1, make_click(), make_click(NOON + 400 * DAY))
    feed.arrive(close_time, HEARTBEAT_PAYLOAD)
    run()
    files_before = data_files(hours.counts.path)
    feed.arrive(close_time, make_click(action="purchase"))
    counts_query = run()

    assert_rows(hours.read(), [("mug", NOON, 0, 0, 1, 1)])
    assert_rows(
        hours.late_clicks.read().select("msg_offset", "action"), [(3, "purchase")]
    )
    assert data_files(hours.counts.path) == files_before
    assert get_state_row_count(counts_query) == 1, "only the hour in the future"


def test_lagging_partition_is_counted_or_routed_as_late(
    spark, place, feed, stragglers, through_gate
):
    hours = ClosedHours(spark, place("hours"))
    close_time = NOON + 3 * HOUR

    def send_on_time_click_with_lag(lag_seconds):
        for _ in range(2):
            feed.arrive(close_time - 1 + lag_seconds * SECOND, HEARTBEAT_PAYLOAD)
        await_all(
            *hours.start(through_gate(), place("checkpoint"), AVAILABLE_NOW_TRIGGER)
        )
        feed.send(
            make_message(
                make_click(action="purchase"), lag_seconds, close_time - 1, partition=1
            )
        )
        through_gate()
        delete_last_commit(place("gate/source"))

    send_on_time_click_with_lag(10)
    send_on_time_click_with_lag(11)
    await_all(*hours.start(through_gate(), place("checkpoint"), AVAILABLE_NOW_TRIGGER))
    assert_rows(hours.read(), [("mug", NOON, 1, 0, 0, 0)])
    assert_rows(stragglers.read().select("kafka_partition", "msg_offset"), [(1, 11)])


def test_upserts_are_idempotent_on_batch_replay(
    spark, place, feed, checkpoint, catch_up
):
    table = serving.running_counts_table(spark, place("counts"))
    feed.arrive(
        NOON,
        *[make_click(product=None)] * 7,
        make_click(action="purchase", product=None)
    )
    catch_up(serving.start_upserting_counts, table, feed.stream())
    delete_last_commit(checkpoint)
    feed.arrive(
        NOON + 9 * DAY, make_click(action="purchase", product=None), make_click()
    )
    catch_up(serving.start_upserting_counts, table, feed.stream())

    assert_rows(table.read(), [(None, NOON, 2, 0, 7, 3), ("mug", NOON, 0, 0, 1, 0)])
    assert spark.sql("SELECT product FROM activity").isStreaming


def test_deduplicates_across_batches_and_restarts(
    spark, place, feed, checkpoint, catch_up
):
    table = resends.distinct_clicks_table(spark, place("clicks"))
    feed.arrive(NOON, make_click(page=None), make_click(page=None), make_click(-1))
    catch_up(resends.start_dropping_resends, table, feed.stream())
    delete_last_commit(checkpoint)
    feed.arrive(
        NOON + 400 * DAY, make_click(page=None), make_click(page=""), make_click(-1)
    )
    catch_up(resends.start_dropping_resends, table, feed.stream())

    stored = table.read().select("adjusted_timestamp", "page")
    assert_rows(stored, [(NOON, None), (NOON, ""), (-1, "home")])


def test_deduplication_reads_only_history_written_under_other_checkpoints(
    spark, place, feed
):
    table = resends.distinct_clicks_table(spark, place("clicks"))
    query = resends.start_dropping_resends(
        feed.stream(), table, place("first"), processing_time_trigger(0)
    )
    try:
        feed.arrive(NOON, *(make_click(NOON + n) for n in range(100)))
        query.processAllAvailable()
        original_contents = {
            file: file.read_bytes() for file in Path(table.path).rglob("part-*")
        }
        for file in original_contents:
            file.write_text("made up for the test: reading this would fail")
        feed.arrive(NOON, make_click(NOON + 99), make_click(NOON + 100))
        query.processAllAvailable()
    finally:
        query.stop()
    for file, content in original_contents.items():
        file.write_bytes(content)

    feed.arrive(NOON, make_click(NOON), make_click(NOON + 101))
    await_all(
        resends.start_dropping_resends(
            feed.stream(), table, place("next"), AVAILABLE_NOW_TRIGGER
        )
    )
    assert_rows(
        table.read().select("adjusted_timestamp"), [(NOON + n,) for n in range(102)]
    )


def test_deduplication_skips_table_lookup_when_state_is_sufficient(
    spark, place, feed, catch_up
):
    table = resends.distinct_clicks_table(spark, place("clicks"))
    feed.arrive(NOON, make_click(page=None))
    catch_up(resends.start_dropping_resends, table, feed.stream())
    query = resends.start_dropping_resends(
        feed.stream(), table, place("checkpoint"), processing_time_trigger(0)
    )
    try:
        feed.arrive(NOON, make_click(-1))
        query.processAllAvailable()
        with stages_run(spark) as stages:
            feed.arrive(
                NOON,
                make_click(page=None),
                make_click(page=""),
                make_click(page=""),
                make_click(-1),
                None,
            )
            query.processAllAvailable()
        feed.arrive(NOON)
        feed.arrive(NOON, make_click(page=""), b"")
        query.processAllAvailable()
    finally:
        query.stop()

    # Expected stages: decode, stateful deduplication, shuffle by output partition, and write.
    assert len(stages) == 4
    stored = table.read().select("adjusted_timestamp", "page")
    assert_rows(stored, [(NOON, None), (NOON, ""), (-1, "home")])


def test_resumed_query_deduplicates_against_rows_from_another_checkpoint(
    spark, place, feed, catch_up
):
    table = resends.distinct_clicks_table(spark, place("clicks"))
    other_feed = TopicProducer(spark, place("other"))
    feed.arrive(NOON, make_click(-1))
    catch_up(resends.start_dropping_resends, table, feed.stream())
    other_feed.arrive(NOON, make_click(page=None))
    await_all(
        resends.start_dropping_resends(
            other_feed.stream(), table, place("next"), AVAILABLE_NOW_TRIGGER
        )
    )
    feed.arrive(NOON, make_click(-1))
    feed.arrive(NOON, make_click(page=None))
    catch_up(resends.start_dropping_resends, table, feed.stream())
    assert_rows(
        table.read().select("adjusted_timestamp", "page"), [(NOON, None), (-1, "home")]
    )


def test_unranked_product_can_reach_top_rank_and_old_windows_are_evicted(
    spark, place, feed, catch_up
):
    table = serving.trending_table(spark, place("trending"))
    feed.arrive(NOON, make_click(), make_click(), make_click(product="pot"))
    feed.arrive(NOON + 2 * HOUR, make_click(product="pot"), make_click(product="pot"))
    feed.arrive(
        NOON + DAY, make_click(NOON + DAY), *[make_click(product="too late")] * 9
    )
    query = catch_up(serving.start_trending, table, places=1)

    window_starts = range(NOON, NOON - HOUR, -10 * MINUTE)
    first_day = [(start, 1, "pot", 3) for start in window_starts]
    next_day = [(start + DAY, 1, "mug", 1) for start in window_starts]
    assert_rows(table.read().drop("timestamp_day"), first_day + next_day)
    assert get_state_row_count(query) == 6


def test_late_click_merges_two_sessions(spark, place, feed, checkpoint, catch_up):
    table = visits.finished_visits_table(spark, place("visits"))
    midpoint = NOON + 30 * MINUTE
    feed.arrive(NOON + HOUR, make_click(), make_click(NOON + HOUR))
    feed.arrive(
        midpoint + 2 * HOUR, make_click(midpoint + 4 * HOUR, visitor="clock ahead")
    )
    catch_up(visits.start_visits, table)
    feed.arrive(
        midpoint + 2 * HOUR,
        make_click(midpoint, "purchase"),
        make_click(midpoint - 1, "too late"),
    )
    feed.arrive(NOON + DAY, make_click(NOON + DAY))
    query = catch_up(visits.start_visits, table)

    assert_rows(
        visits.read_visits(table, checkpoint).filter("visitor = 'v1'"),
        [("v1", NOON, NOON + HOUR, 3, 1), ("v1", NOON + DAY, NOON + DAY, 1, 0)],
    )
    assert get_state_row_count(query) == 1


def test_cart_is_abandoned_once_no_matching_purchase_can_arrive(
    spark, place, feed, checkpoint, catch_up
):
    table = carts.abandoned_carts_table(spark, place("carts"))
    added_at = NOON + 10 * MINUTE
    purchase_times = {
        "at once": added_at,
        "just before": added_at - 1,
        "too slow": added_at + HOUR + 1,
    }
    feed.arrive(
        added_at,
        *(make_click(ts, "purchase", visitor=v) for v, ts in purchase_times.items())
    )
    visitors = [*purchase_times, "last moment", "never", "never"]
    feed.arrive(
        added_at, *(make_click(added_at, "add_to_cart", visitor=v) for v in visitors)
    )
    feed.arrive(
        added_at + 3 * HOUR,
        make_click(added_at + HOUR, "purchase", visitor="last moment"),
    )
    catch_up(carts.start_abandoned_carts, table)
    assert_rows(carts.read_abandoned_carts(table, checkpoint), [])

    feed.arrive(added_at + 3 * HOUR + 1, HEARTBEAT_PAYLOAD)
    catch_up(carts.start_abandoned_carts, table)
    abandoned = [("just before",), ("too slow",), ("never",), ("never",)]
    assert_rows(
        carts.read_abandoned_carts(table, checkpoint).select("visitor"), abandoned
    )

    feed.arrive(added_at + 4 * HOUR, HEARTBEAT_PAYLOAD)
    catch_up(carts.start_abandoned_carts, table)
    assert_rows(table.read().select("visitor"), abandoned)

    delete_last_commit(checkpoint)
    feed.arrive(added_at + DAY, HEARTBEAT_PAYLOAD)
    catch_up(carts.start_abandoned_carts, table)
    assert_rows(table.read().select("visitor"), abandoned)
    state = spark.read.format("statestore").load(checkpoint)
    assert state.count() == 1, "only the key that tells the time"


def test_purchase_in_lagging_partition_prevents_cart_abandonment(
    spark, place, feed, checkpoint, catch_up, through_gate
):
    table = carts.abandoned_carts_table(spark, place("carts"))
    feed.arrive(
        NOON,
        make_click(NOON, "add_to_cart"),
        make_click(NOON, "add_to_cart", visitor="never"),
    )
    feed.arrive(NOON + 3 * HOUR + 5 * SECOND, HEARTBEAT_PAYLOAD)
    catch_up(carts.start_abandoned_carts, table, through_gate())
    assert_rows(carts.read_abandoned_carts(table, checkpoint), [])

    feed.send(
        make_message(
            make_click(NOON + HOUR, "purchase"), arrival=NOON + 3 * HOUR, partition=1
        )
    )
    feed.arrive(NOON + DAY, HEARTBEAT_PAYLOAD)
    catch_up(carts.start_abandoned_carts, table, through_gate())
    assert_rows(table.read().select("visitor"), [("never",)])
