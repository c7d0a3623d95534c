"""Physical plan checks for performance problems that would only appear at scale."""

import re

import pytest

from shoptrail.plans import archive, messages, pages, products, referrers, visitors


@pytest.fixture
def explained(spark, small_shop, capsys):
    """Return a function that captures the physical plan of a plan's DataFrame as text."""

    def explain(plan):
        plan(spark, small_shop).explain()
        return capsys.readouterr().out

    return explain


def test_action_counts_prune_columns_and_shuffle_partial_counts_once(explained):
    plan = explained(products.activity_by_product)
    assert (
        "ReadSchema: struct<adjusted_timestamp:bigint,action:string,product:string>"
        in plan
    )
    assert plan.count("Exchange") == 1
    assert "partial_count" in plan


def test_messages_are_parsed_once_without_python_udf_or_shuffle(explained):
    plan = explained(messages.decode_messages)
    assert plan.count("from_json") == 1
    assert not re.search("Python|Exchange", plan)


def test_tagging_clicks_with_few_offset_ranges_avoids_shuffle_and_map_creation(
    explained,
):
    plan = explained(messages.activity_with_offset_ranges)
    assert not re.search(r"Exchange hashpartitioning|map\(", plan)


def test_rankings_apply_window_group_limit_before_shuffle(explained):
    assert re.search(
        "WindowGroupLimit .* Partial", explained(products.top_products_per_hour)
    )


def test_sessionization_shuffles_once_without_visitor_skew(explained):
    assert explained(visitors.visitor_sessions).count("Exchange") == 1


@pytest.mark.parametrize(
    "plan",
    [
        archive.archive_offset_audit,
        messages.click_quality_report,
        messages.layer_reconciliation,
        pages.landing_page_bounces,
        pages.page_transitions,
        products.brand_rollup,
        products.product_funnel,
        products.trailing_visitors,
        products.weekly_reach_estimate,
        referrers.purchase_attribution,
        referrers.referrer_audience_overlap,
        referrers.referrer_traffic,
        visitors.cohort_retention,
    ],
)
def test_report_uses_only_equi_joins_and_no_single_partition_exchange(explained, plan):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition", explained(plan)
    )
