"""Edge-case tests for reports, using small synthetic datasets and hand-calculated results."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoptrail.plans import (
    archive,
    messages,
    pages,
    products,
    referrers,
    streams,
    visitors,
)
from tests.support.results import assert_rows
from tests.support.rows import (
    ARCHIVE_ROW_SCHEMA,
    CLICK_SCHEMA,
    DAY,
    HOUR,
    MESSAGES,
    MINUTE,
    NOON,
    archived,
    make_click,
    make_message,
)

VIEW = "page_view"
CART = "add_to_cart"
BUY = "purchase"
COUNT_COLUMNS = "purchase_count add_to_cart_count page_view_count"
SCHEMAS = {
    "click_events": CLICK_SCHEMA,
    "activity_archive": ARCHIVE_ROW_SCHEMA,
    "topic_messages": MESSAGES,
    "product_list": pa.schema({"product": "string"}),
    "referrer_list": pa.schema({"referrer": "string"}),
}


@pytest.fixture
def report(spark, tmp_path):
    """Return a helper that writes tables to Parquet, runs a plan and selects the given columns."""

    def run_report(plan, columns, **tables):
        for name, rows in tables.items():
            pq.write_table(
                pa.Table.from_pylist(rows, SCHEMAS[name]), tmp_path / f"{name}.parquet"
            )
        return plan(spark, str(tmp_path)).select(columns.split())

    return run_report


def test_funnel_requires_ordered_steps_and_allows_equal_timestamps(report):
    steps_by_visitor = {
        "all at once": [(1, VIEW), (1, CART), (1, BUY)],
        "cart first": [(1, CART), (2, VIEW), (3, BUY)],
        "bought first": [(1, VIEW), (2, BUY), (3, CART)],
        "middle cart counts": [(1, CART), (2, VIEW), (3, CART), (4, BUY), (5, CART)],
        "no cart between": [(1, CART), (2, VIEW), (4, BUY), (5, CART)],
        None: [(1, VIEW), (2, CART), (3, BUY)],
    }
    clicks = [
        make_click(*step, visitor=name)
        for name, steps in steps_by_visitor.items()
        for step in steps
    ]
    clicks.append(make_click(1, BUY, product="never viewed"))
    columns = "product viewers carters buyers conversion"
    result = report(products.product_funnel, columns, click_events=clicks)
    assert_rows(result, [("mug", 5, 4, 2, 0.4)])


def test_cohort_retention_omits_inactive_days_and_truncates_days_toward_zero(report):
    events = [
        (-1, "a"),
        (DAY - 1, ""),
        (2 * DAY, "a"),
        (2 * DAY, "a"),
        (DAY, "b"),
        (5 * DAY, None),
    ]
    clicks = [make_click(timestamp, visitor=name) for timestamp, name in events]
    columns = "cohort_day days_since active_visitors cohort_size retention"
    result = report(visitors.cohort_retention, columns, click_events=clicks)
    assert_rows(result, [(0, 0, 2, 2, 1.0), (0, 2, 1, 2, 0.5), (DAY, 0, 1, 1, 1.0)])


def test_trailing_window_spans_seven_clock_hours(report):
    events = [
        (0, "a", BUY),
        (1, "b", VIEW),
        (6, "b", VIEW),
        (7, None, VIEW),
        (14, None, BUY),
    ]
    rows = [
        archived(hour * HOUR, visitor=name, action=action)
        for hour, name, action in events
    ]
    columns = "timestamp_hour unique_visitors purchase_count"
    assert_rows(
        report(products.trailing_visitors, columns, activity_archive=rows),
        [
            (0, 1, 1),
            (HOUR, 2, 1),
            (6 * HOUR, 2, 1),
            (7 * HOUR, 1, 0),
            (14 * HOUR, 0, 1),
        ],
    )


def test_brand_rollup_splits_on_first_comma_and_counts_distinct_visitors_per_level(
    report,
):
    rows = [
        archived(HOUR, product="Acme,Mug,Red", action=BUY),
        archived(-HOUR, product="Acme,Pot"),
        archived(0, product="plain", action="wishlist", visitor="v2"),
        archived(0, product=None, action=CART, visitor=None),
    ]
    columns = f"timestamp_day scope brand product {COUNT_COLUMNS} unique_visitors"
    assert_rows(
        report(products.brand_rollup, columns, activity_archive=rows),
        [
            (0, "product", "Acme", "Acme,Mug,Red", 1, 0, 0, 1),
            (0, "product", "Acme", "Acme,Pot", 0, 0, 1, 1),
            (0, "product", None, "plain", 0, 0, 0, 1),
            (0, "product", None, None, 0, 1, 0, 0),
            (0, "brand", "Acme", None, 1, 0, 1, 1),
            (0, "brand", None, None, 0, 1, 0, 1),
            (0, "shop", None, None, 1, 1, 1, 2),
        ],
    )


def test_spike_requires_five_views_and_five_times_prior_24_hour_mean(report):
    views = {
        ("at", 0): 24,
        ("at", 24): 5,
        ("over", 0): 25,
        ("over", 24): 5,
        ("over", 25): 5,
    }
    views["few", 0] = 4
    clicks = [
        make_click(h * HOUR, product=name)
        for (name, h), n in views.items()
        for _ in range(n)
    ]
    columns = "product timestamp_hour page_view_count prior_views"
    assert_rows(
        report(products.product_hour_spikes, columns, click_events=clicks),
        [
            ("at", 0, 24, 0),
            ("at", DAY, 5, 24),
            ("over", 0, 25, 0),
            ("over", 25 * HOUR, 5, 5),
        ],
    )


def test_top_products_keeps_ten_and_computes_share_before_limit(report):
    rows = [archived(0, product=name, action=BUY) for name in "ponmlkjihgfedcba"]
    rows += [archived(0, product="p"), archived(0, product="o", action=CART)]
    rows += [archived(0, product=None, action=BUY), archived(HOUR, action=None)]
    columns = "timestamp_hour place product purchase_share"
    expected_top_ten = [
        (0, rank, name, 1 / 16) for rank, name in enumerate("opabcdefgh", 1)
    ]
    result = report(products.top_products_per_hour, columns, activity_archive=rows)
    assert_rows(result, [*expected_top_ten, (HOUR, 1, "mug", None)])


def test_unsold_products_matches_product_and_action_case_sensitively(report):
    rows = [archived(0), archived(0), archived(HOUR, action="Purchase")]
    rows += [archived(product=name, action=BUY) for name in ("Mug", "pot")]
    catalog = [{"product": name} for name in ("mug", "mug", "pot", "never clicked")]
    columns = "product page_view_count add_to_cart_count last_seen_hour"
    result = report(
        products.unsold_products, columns, activity_archive=rows, product_list=catalog
    )
    assert_rows(result, [("mug", 2, 0, HOUR), ("never clicked", 0, 0, None)])


def test_daily_click_share_includes_null_and_empty_referrers(report):
    clicks = [make_click(-1, BUY, referrer=None)] * 2 + [
        make_click(1, None, referrer=None, visitor="v2")
    ]
    clicks += [make_click(DAY - 1, referrer="", visitor=None), make_click(DAY, CART)]
    columns = f"referrer timestamp_day click_count {COUNT_COLUMNS} unique_visitors click_share"
    assert_rows(
        report(referrers.referrer_traffic, columns, click_events=clicks),
        [
            (None, 0, 3, 2, 0, 0, 2, 0.75),
            ("", 0, 1, 0, 0, 1, 0, 0.25),
            ("search", DAY, 1, 0, 1, 0, 1, 1.0),
        ],
    )


def test_attribution_window_is_exactly_seven_days(report):
    clicks = [
        *(
            make_click(0, referrer=name, visitor=v)
            for name in ("mail", "Zine")
            for v in ("v1", None)
        ),
        make_click(1, referrer=""),
        *[make_click(7 * DAY, BUY, referrer="Internal", product="in time")] * 2,
        make_click(7 * DAY + 1, BUY, referrer=None, product="too late"),
        make_click(8 * DAY, BUY, referrer="ad", product="own touch"),
        make_click(1, BUY, visitor=None, product="anonymous"),
    ]
    columns = "product referrer purchase_count"
    assert_rows(
        report(referrers.purchase_attribution, columns, click_events=clicks),
        [
            ("in time", "Zine", 2),
            ("too late", None, 1),
            ("own touch", "ad", 1),
            ("anonymous", None, 1),
        ],
    )


VISIT_CLICKS = [
    make_click(0, page="b"),
    make_click(0, page="a", product="pot"),
    make_click(30 * MINUTE, BUY, page=None),
    *[make_click(HOUR + 1, CART, page="a", product=None)] * 2,
    make_click(0, visitor="", page=None),
    make_click(0, visitor=None),
]


def test_session_continues_after_gap_of_exactly_thirty_minutes(report):
    columns = (
        f"visitor session_start session_end click_count {COUNT_COLUMNS} product_count"
    )
    assert_rows(
        report(visitors.visitor_sessions, columns, click_events=VISIT_CLICKS),
        [
            ("v1", 0, 30 * MINUTE, 3, 1, 0, 2, 2),
            ("v1", HOUR + 1, HOUR + 1, 2, 0, 2, 0, 0),
            ("", 0, 0, 1, 0, 0, 1, 1),
        ],
    )


def test_zero_duration_session_counts_as_bounce(report):
    columns = "landing_page session_count bounce_count buying_sessions bounce_rate"
    result = report(pages.landing_page_bounces, columns, click_events=VISIT_CLICKS)
    assert_rows(result, [("a", 2, 1, 1, 0.5), (None, 1, 1, 0, 1.0)])


def test_page_transitions_count_only_internal_clicks_with_non_empty_pages(report):
    transitions = [
        ("a", "a", None),
        ("a", "b", "v1"),
        ("a", "b", "v1"),
        ("a", "b", ""),
        ("", "b", "v1"),
    ]
    clicks = [
        make_click(referrer="Internal", prev_page=src, page=dst, visitor=v)
        for src, dst, v in transitions
    ]
    clicks.append(make_click(referrer="internal", prev_page="a", page="c"))
    columns = "prev_page page move_count unique_visitors probability"
    result = report(pages.page_transitions, columns, click_events=clicks)
    assert_rows(result, [("a", "a", 1, 0, 0.25), ("a", "b", 3, 2, 0.75)])


def test_association_rules_require_two_baskets_and_twenty_percent_confidence(report):
    baskets = ["abc"] * 2 + ["a"] * 7 + ["ad"] + ["b"] * 9 + ["e"]
    cart_items = [
        (str(index), name) for index, basket in enumerate(baskets) for name in basket
    ]
    clicks = [
        make_click(0, CART, visitor=visitor, product=name)
        for visitor, name in cart_items
    ]
    columns = "if_product and_product then_product basket_count confidence lift"
    assert_rows(
        report(products.basket_rules, columns, click_events=clicks),
        [
            ("a", None, "b", 2, 0.2, 4 / 11),
            ("a", None, "c", 2, 0.2, 2.0),
            ("c", None, "a", 2, 1.0, 2.0),
            ("c", None, "b", 2, 1.0, 20 / 11),
            ("a", "b", "c", 2, 1.0, 10.0),
            ("a", "c", "b", 2, 1.0, 20 / 11),
            ("b", "c", "a", 2, 1.0, 2.0),
        ],
    )


def test_consumer_lag_counts_messages_and_ignores_offset_gaps(report):
    rows = [
        archived(offsets=(8, 9)),
        archived(offsets=(9, 10)),
        archived(topic="retired"),
    ]
    topic_messages = [
        make_message(b"old", 9, 1),
        make_message(None, 10, 3),
        make_message(b"abc", 15, 2),
    ]
    topic_messages.append(make_message(b"x", 4, 7, partition=1))
    columns = (
        "topic kafka_partition saved_offset end_offset pending_messages pending_bytes"
    )
    tables = {"activity_archive": rows, "topic_messages": topic_messages}
    assert_rows(
        report(archive.consumer_lag, f"{columns} oldest_pending", **tables),
        [
            ("shop", 0, 10, 16, 2, 3, 2),
            ("shop", 1, None, 5, 1, 1, 7),
            ("retired", 0, 1, None, 0, 0, None),
        ],
    )


def test_offset_audit_compares_each_range_with_all_preceding_ranges(report):
    ranges = [(2, 9), (9, 100), (9, 100), (10, 20), (90, 110), (115, 120)]
    rows = [archived(offsets=offsets) for offsets in ranges]
    columns = "from_offset until_offset covered_until kind offset_count"
    assert_rows(
        report(archive.archive_offset_audit, columns, activity_archive=rows),
        [
            (10, 20, 100, "overlap", 10),
            (90, 110, 100, "overlap", 10),
            (115, 120, 110, "gap", 5),
        ],
    )


def test_click_can_fail_multiple_quality_checks(report):
    invalid_click = make_click(
        0, None, visitor=None, product=None, referrer=None, prev_page="a"
    )
    clicks = [invalid_click, invalid_click | {"file_no": 2}, make_click(0)]
    clicks.append(make_click(DAY, referrer="Internal", visitor=""))
    result = report(
        messages.click_quality_report,
        "timestamp_day click_count missing_visitor unknown_action unlisted_product "
        "unlisted_referrer wrong_prev_page resent",
        click_events=clicks,
        product_list=[{"product": "mug"}] * 2,
        referrer_list=[{"referrer": "search"}, {"referrer": "Internal"}],
    )
    assert_rows(result, [(0, 3, 2, 2, 2, 2, 2, 1), (DAY, 1, 1, 0, 0, 0, 1, 0)])


def test_speed_layer_counts_only_clicks_after_last_state_timeout(report):
    arrivals = [(0, "a"), (2 * HOUR, "b"), (4 * HOUR + 1, "a"), (6 * HOUR + 1, None)]
    topic_messages = [
        make_message(make_click(visitor=name), n, ts)
        for n, (ts, name) in enumerate(arrivals)
    ]
    columns = "timestamp_hour batch_clicks speed_clicks batch_visitors speed_visitors state_resets"
    result = report(
        messages.layer_reconciliation, columns, topic_messages=topic_messages
    )
    assert_rows(result, [(NOON, 4, 2, 2, 1, 1)])


def test_weekly_reach_spans_seven_calendar_days(report):
    events = [(0, "a"), (0, "b"), (6, "b"), (6, "c"), (7, None), (14, None)]
    clicks = [make_click(day * DAY, visitor=name) for day, name in events]
    columns = "timestamp_day day_visitors week_visitors"
    result = report(products.weekly_reach_estimate, columns, click_events=clicks)
    assert_rows(result, [(0, 2, 2), (6 * DAY, 2, 3), (7 * DAY, 0, 2), (14 * DAY, 0, 0)])


def test_hourly_referrer_counts_accumulate_across_batches_including_null_referrer(
    report,
):
    payloads = [
        make_click(-1, BUY, referrer=None),
        b"junk",
        make_click(HOUR),
        make_click(HOUR - 1, referrer=None),
    ]
    topic_messages = [
        make_message(payload, n, NOON + n * DAY) for n, payload in enumerate(payloads)
    ]
    columns = "referrer timestamp_hour click_count purchase_count"
    result = report(
        streams.stream_referrer_hours, columns, topic_messages=topic_messages
    )
    assert_rows(result, [(None, 0, 2, 1), ("search", HOUR, 1, 0)])
