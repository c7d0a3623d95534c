"""Tests that splitting hot keys gives the same results as processing each key unsplit."""

import re
from collections import Counter, defaultdict
from itertools import accumulate, combinations, groupby, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shoptrail.functions.times import time_slot_index
from shoptrail.operators import sessions, skew
from shoptrail.operators.baskets import Baskets
from shoptrail.operators.referrers import (
    estimate_audience_overlaps,
    compute_removal_effects,
)
from shoptrail.plans import products, referrers, visitors
from shoptrail.settings import default_settings
from shoptrail.sources.dataset import Dataset
from shoptrail.sources.workspace import BROADCAST_LIMIT_SETTING
from tests.support.results import (
    assert_rows,
    assert_same_records,
    collect_records,
    run_sql,
)
from tests.support.rows import CLICK_SCHEMA, MINUTE, SECOND, make_click, frame


def group_by_visitor(clicks):
    grouped = defaultdict(list)
    for row in sorted(clicks, key=lambda row: row["adjusted_timestamp"]):
        if row["visitor"] is not None:
            grouped[row["visitor"]].append(row)
    return grouped.values()


@pytest.fixture
def as_if_huge(spark):
    """Disable broadcast joins and treat most visitors, including null, as hot keys."""
    settings = {
        skew.HOT_KEY_SETTING: "5",
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with default_settings(spark, settings):
        yield


@pytest.mark.usefixtures("as_if_huge")
def test_marks_keys_above_threshold_as_hot_including_null(spark):
    expected = [(None, True)] * 6 + [("", False)] * 5 + [("busy", True)] * 6
    input_df = spark.createDataFrame([key for key, _ in expected], "string")
    assert_rows(skew.mark_hot_keys(input_df, "value"), expected)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "plan, sql",
    [
        (visitors.visitor_sessions, visitors.VISITOR_SESSIONS_SQL),
        (referrers.purchase_attribution, referrers.PURCHASE_ATTRIBUTION_SQL),
        (products.basket_rules, products.BASKET_RULES_SQL),
    ],
    ids=["sessions", "attribution", "rules"],
)
def test_large_scale_plans_match_reference_sql(spark, awkward_shop, plan, sql):
    assert_same_records(
        collect_records(plan(spark, awkward_shop)), run_sql(sql, awkward_shop)
    )


def test_running_sum_carries_across_chunks(spark):
    input_df = spark.range(-20, 20).withColumn("key", when(col("id") % 2 == 0, "even"))
    running_sum_df = skew.with_preceding_aggregates(
        input_df, ["key"], time_slot_index("id", 7), ["id"], F.sum, before=col("id")
    )
    expected = [
        pair
        for values in (range(-20, 20, 2), range(-19, 20, 2))
        for pair in zip(values, [None, *accumulate(values)])
    ]
    assert_rows(running_sum_df.select("id", "before"), expected)


def compute_expected_paths(clicks):
    for visitor_clicks in group_by_visitor(clicks):
        timestamps = [row["adjusted_timestamp"] for row in visitor_clicks]
        session_ids = accumulate(
            (b - a > 30 * MINUTE for a, b in pairwise(timestamps)), initial=0
        )
        steps = [
            step
            for step in zip(
                session_ids, timestamps, (row["page"] for row in visitor_clicks)
            )
            if step[2]
        ]
        for _, session in groupby(sorted(steps), key=lambda step: step[0]):
            pages = [page for page, _ in groupby(step[2] for step in session)]
            yield from zip(pages, pages[1:], pages[2:])


@pytest.mark.parametrize(
    "limit", [0, 600, 10_000], ids=["all hot", "one hot", "none hot"]
)
def test_page_paths_are_independent_of_hot_key_threshold(spark, limit):
    rng = Random(2)
    gaps = [0, 0, SECOND, 5 * SECOND, 9 * SECOND, 20 * SECOND, MINUTE, 15 * MINUTE]
    clicks = [
        make_click(
            timestamp,
            visitor=rng.choice(["hot", "hot", "hot", "", "v1", None]),
            page=rng.choice(["a", "a", "b", "c", "", None]),
        )
        for timestamp in accumulate(rng.choices(gaps, k=2000), initial=-600 * MINUTE)
    ]
    with default_settings(spark, {skew.HOT_KEY_SETTING: str(limit)}):
        assert_rows(
            sessions.page_paths(frame(spark, CLICK_SCHEMA, clicks)),
            compute_expected_paths(clicks),
        )


@pytest.mark.parametrize("click_count", [2000, 8000])
def test_sessionize_keeps_partition_size_bounded_as_input_grows(spark, click_count):
    clicks_df = frame(
        spark, CLICK_SCHEMA, (make_click(visitor=f"v{n}") for n in range(click_count))
    )
    with default_settings(spark, {"spark.shoptrail.taskRows": "100"}):
        sessions_df = sessions.sessionize(clicks_df)
    partition_sizes = sessions_df.rdd.glom().map(len).collect()
    assert sum(partition_sizes) == click_count
    assert max(partition_sizes) <= 200


@pytest.mark.parametrize("report", [sessions.landing_pages, sessions.page_paths])
def test_session_reports_derive_partition_count_from_click_count(spark, capsys, report):
    clicks_df = frame(
        spark, CLICK_SCHEMA, (make_click(visitor=f"v{n}") for n in range(2000))
    )
    with default_settings(spark, {"spark.shoptrail.taskRows": "2"}):
        report(clicks_df).explain()
    assert re.search(r"hashpartitioning\(visitor#\d+, 1000\)", capsys.readouterr().out)


def test_blockwise_basket_overlaps_match_brute_force_pair_counts(spark, awkward_shop):
    pair_counts = Counter(
        pair
        for visitor_clicks in group_by_visitor(
            run_sql("FROM click_events", awkward_shop)
        )
        for pair in combinations(
            sorted({row["product"] for row in visitor_clicks} - {None}), 2
        )
    )
    baskets = Baskets(Dataset(spark, awkward_shop).clicks(), block_items=4)
    overlaps_df = baskets.describe(baskets.overlaps(min_together=1), "", "other_")
    assert_rows(
        overlaps_df.select("product", "other_product", "together"),
        [(*pair, count) for pair, count in pair_counts.items()],
    )


def compute_expected_journeys(clicks, listed_referrers):
    for visitor_clicks in group_by_visitor(clicks):
        purchase_times = [
            row["adjusted_timestamp"]
            for row in visitor_clicks
            if row["action"] == "purchase"
        ]
        touchpoints = {
            (row["adjusted_timestamp"], row["referrer"]) for row in visitor_clicks
        }
        eligible_touchpoints = sorted(
            (timestamp, referrer)
            for timestamp, referrer in touchpoints
            if referrer in listed_referrers
            and timestamp <= min(purchase_times, default=timestamp)
        )
        if eligible_touchpoints:
            yield [
                "<start>",
                *(name for _, name in eligible_touchpoints),
                "<bought>" if purchase_times else "<lost>",
            ]


def compute_expected_conversion(journeys, removed_referrer=None):
    states = sorted({state for journey in journeys for state in journey})
    transition_counts = np.zeros((len(states), len(states)))
    for journey in journeys:
        for source, target in pairwise([*journey, journey[-1]]):
            next_state = "<lost>" if target == removed_referrer else target
            transition_counts[states.index(source), states.index(next_state)] += 1
    absorption_probs = np.linalg.matrix_power(
        transition_counts / transition_counts.sum(axis=1, keepdims=True), 10_000
    )
    return absorption_probs[states.index("<start>"), states.index("<bought>")]


@pytest.mark.parametrize("shop", ["small_shop", "awkward_shop"])
def test_removal_effects_match_reference_markov_chain(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    listed_referrers = {
        row["referrer"] for row in run_sql("FROM referrer_list", data_dir)
    } - {"Internal"}
    journeys = list(
        compute_expected_journeys(
            run_sql("FROM click_events", data_dir), listed_referrers
        )
    )
    journey_counts = Counter(
        name for journey in journeys for name in set(journey[1:-1])
    )

    with default_settings(spark, {skew.HOT_KEY_SETTING: "8"}):
        effects = referrers.referrer_removal_effect(spark, data_dir).collect()
    assert {row.referrer: row.journey_count for row in effects} == journey_counts
    for row in effects:
        assert row.conversion == pytest.approx(compute_expected_conversion(journeys))
        assert row.conversion_without == pytest.approx(
            compute_expected_conversion(journeys, row.referrer)
        )


def test_removal_effects_and_audience_overlaps_support_large_referrer_lists(spark):
    names = [f"site {n:04d}" for n in range(1001)]
    referrers_df = frame(
        spark, CLICK_SCHEMA, (make_click(referrer=name) for name in names)
    )
    purchases_df = frame(
        spark,
        CLICK_SCHEMA,
        (make_click(0, "purchase", referrer=n, visitor=n) for n in names),
    )
    effects = compute_removal_effects(purchases_df, referrers_df).collect()
    assert sorted(row.referrer for row in effects) == names
    assert [row[1:] for row in effects] == [pytest.approx((1, 1, 1000 / 1001))] * 1001

    overlaps_df = estimate_audience_overlaps(purchases_df, referrers_df)
    assert overlaps_df.filter("referrer_a < referrer_b").count() == 1001 * 1000 // 2
    assert_rows(
        overlaps_df.filter("referrer_a = 'site 0999'"),
        [("site 0999", "site 1000", 2, 0)],
    )
