"""Tests that compare each plan's output with its reference SQL."""

import math
from bisect import bisect_left, bisect_right

import pytest

from shoptrail.operators.quality import DELAY_QUANTILES
from shoptrail.plans import (
    archive,
    batch_layer,
    messages,
    pages,
    products,
    referrers,
    streams,
    visitors,
)
from tests.support.results import (
    assert_same_records,
    assert_sketch_accuracy,
    pair_records,
    collect_records,
    run_sql,
)
from tests.support.rows import HOUR

REPORTS = {
    archive.archive_offset_audit: archive.ARCHIVE_OFFSET_AUDIT_SQL,
    archive.consumer_lag: archive.CONSUMER_LAG_SQL,
    archive.resume_offsets: archive.RESUME_OFFSETS_SQL,
    messages.activity_with_offset_ranges: messages.ACTIVITY_WITH_OFFSET_RANGES_SQL,
    messages.backfill_weblog: messages.BACKFILL_WEBLOG_SQL,
    messages.click_quality_report: messages.CLICK_QUALITY_REPORT_SQL,
    messages.decode_messages: messages.DECODE_MESSAGES_SQL,
    messages.export_tab_separated: messages.EXPORT_TAB_SEPARATED_SQL,
    messages.quarantine_messages: messages.QUARANTINE_MESSAGES_SQL,
    pages.landing_page_bounces: pages.LANDING_PAGE_BOUNCES_SQL,
    pages.page_click_depth: pages.PAGE_CLICK_DEPTH_SQL,
    pages.page_transitions: pages.PAGE_TRANSITIONS_SQL,
    pages.top_page_paths: pages.TOP_PAGE_PATHS_SQL,
    products.activity_by_product: products.ACTIVITY_BY_PRODUCT_SQL,
    products.basket_rules: products.BASKET_RULES_SQL,
    products.brand_rollup: products.BRAND_ROLLUP_SQL,
    products.co_viewed_products: products.CO_VIEWED_PRODUCTS_SQL,
    products.product_families: products.PRODUCT_FAMILIES_SQL,
    products.product_funnel: products.PRODUCT_FUNNEL_SQL,
    products.product_hour_spikes: products.PRODUCT_HOUR_SPIKES_SQL,
    products.top_products_per_hour: products.TOP_PRODUCTS_PER_HOUR_SQL,
    products.trailing_visitors: products.TRAILING_VISITORS_SQL,
    products.under_exposure_ratio: products.UNDER_EXPOSURE_RATIO_SQL,
    products.unsold_products: products.UNSOLD_PRODUCTS_SQL,
    products.visitors_by_product: products.VISITORS_BY_PRODUCT_SQL,
    referrers.purchase_attribution: referrers.PURCHASE_ATTRIBUTION_SQL,
    referrers.referrer_traffic: referrers.REFERRER_TRAFFIC_SQL,
    visitors.activity_without_crawlers: visitors.ACTIVITY_WITHOUT_CRAWLERS_SQL,
    visitors.cohort_retention: visitors.COHORT_RETENTION_SQL,
    visitors.visitor_sessions: visitors.VISITOR_SESSIONS_SQL,
}

SKETCHED_REPORTS = {
    batch_layer.serving_merge_visitors: batch_layer.SERVING_MERGE_VISITORS_EXACT_SQL,
    batch_layer.visitor_sketch_table: batch_layer.VISITOR_SKETCH_TABLE_EXACT_SQL,
    messages.layer_reconciliation: messages.LAYER_RECONCILIATION_EXACT_SQL,
    products.visitor_sketch_daily_merge: products.VISITOR_SKETCH_DAILY_MERGE_EXACT_SQL,
    products.weekly_reach_estimate: products.WEEKLY_REACH_EXACT_SQL,
}

SKETCHED_COLUMNS = {
    "unique_visitors",
    "speed_visitors",
    "day_visitors",
    "week_visitors",
    "peak_hour_visitors",
}


def make_test_cases(plans, *dataset_names):
    """Return a test case for each plan and its reference SQL on each named dataset."""
    return [
        pytest.param(plan, sql, dataset_name, id=f"{plan.__name__}-{dataset_name}")
        for plan, sql in plans.items()
        for dataset_name in dataset_names
    ]


@pytest.fixture(params=["medium_shop", "awkward_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def test_erased_visitors_are_excluded_from_aggregates(spark, small_shop):
    expected = run_sql(archive.ARCHIVE_ERASE_VISITORS_EXACT_SQL, small_shop)
    assert any(row["rows_erased"] and not row["rows_kept"] for row in expected)
    actual = collect_records(archive.archive_erase_visitors(spark, small_shop))
    assert_sketch_accuracy(actual, expected, "unique_visitors")


def test_gap_backfill_recovers_lost_batches_from_retained_messages(spark, medium_shop):
    actual = collect_records(archive.archive_gap_refill(spark, medium_shop))
    assert sum(row["rows_added"] for row in actual) > 0
    assert_same_records(actual, run_sql(archive.ARCHIVE_GAP_REFILL_SQL, medium_shop))


def test_published_clicks_decode_to_their_source_rows(spark, shop):
    published = messages.publish_clicks(spark, shop).drop("msg_value")
    expected = run_sql(messages.PUBLISHED_CLICKS_WITHOUT_VALUES_SQL, shop)
    assert_same_records(collect_records(published), expected)


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, shop):
    delays_by_partition = {
        (row["topic"], row["kafka_partition"]): row["delays"]
        for row in run_sql(messages.SORTED_ARRIVAL_DELAYS_SQL, shop)
    }
    for row in messages.arrival_delay_quantiles(spark, shop).collect():
        delays = delays_by_partition.pop((row.topic, row.kafka_partition))
        assert row.click_count == len(delays)
        assert row.beyond_timeout == sum(delay > 2 * HOUR for delay in delays)
        tolerance = 0.001 * len(delays) + 1
        for column, quantile in DELAY_QUANTILES.items():
            min_rank = bisect_left(delays, row[column]) + 1
            max_rank = bisect_right(delays, row[column])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(delays) <= max_rank + tolerance
            )
    assert not delays_by_partition


def test_audience_overlap_error_is_within_three_percent_of_union_size(spark, shop):
    approx_columns = ("either_visitors", "shared_visitors")
    actual = collect_records(referrers.referrer_audience_overlap(spark, shop))
    expected = run_sql(referrers.REFERRER_AUDIENCE_OVERLAP_EXACT_SQL, shop)
    for estimate, exact in pair_records(actual, expected, approx_columns):
        assert 0 <= estimate["shared_visitors"] <= estimate["either_visitors"]
        for column in approx_columns:
            assert (
                abs(estimate[column] - exact[column])
                <= 0.03 * exact["either_visitors"] + 2
            )


def test_heavy_hitters_include_all_frequent_pages_and_exclude_infrequent_ones(
    spark, shop
):
    heavy_hitters = pages.heavy_hitter_pages(spark, shop).collect()
    actual = {(row.timestamp_day, row.page): row for row in heavy_hitters}
    for exact in run_sql(pages.DAILY_PAGE_CLICKS_SQL, shop):
        share = exact["clicks"] / exact["day_clicks"]
        if row := actual.pop((exact["timestamp_day"], exact["page"]), None):
            assert share >= 0.009
            assert row.day_clicks == exact["day_clicks"]
            assert abs(row.estimated_clicks - exact["clicks"]) <= 0.001 * row.day_clicks
        else:
            assert share < 0.01
    assert not actual
