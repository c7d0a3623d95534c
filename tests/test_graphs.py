"""Tests for the graph algorithms against pure Python reference implementations."""

from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from shoptrail.operators import graphs
from shoptrail.operators.skew import HOT_KEY_SETTING
from shoptrail.plans.pages import PAGE_TRANSITIONS_SQL, page_rank
from shoptrail.settings import default_settings
from shoptrail.sources.workspace import BROADCAST_LIMIT_SETTING, Materialized
from tests.support.results import assert_rows, run_sql


def compute_expected_page_rank(transitions, iterations=20):
    nodes = {node for transition in transitions for node in transition}
    out_degrees = Counter(source for source, _ in transitions)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes - out_degrees.keys())
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for source, target in transitions:
            contributions[target] += scores[source] / out_degrees[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def test_page_rank_matches_reference_implementation(spark, small_shop):
    edges = run_sql(PAGE_TRANSITIONS_SQL, small_shop)
    transitions = [
        (edge["prev_page"], edge["page"])
        for edge in edges
        for _ in range(edge["move_count"])
    ]
    scores = dict(page_rank(spark, small_shop).collect())
    assert scores == pytest.approx(compute_expected_page_rank(transitions), rel=1e-9)


@pytest.mark.parametrize("hot_key_rows", ["1", "1000"], ids=["sliced", "whole"])
def test_page_rank_handles_dangling_nodes_and_self_loops_without_broadcast(
    spark, hot_key_rows
):
    transitions = [
        ("start", "a"),
        ("a", "a"),
        ("a", "end"),
        ("a", "end"),
        ("island", "island"),
    ]
    weighted_edges = [
        (*transition, weight) for transition, weight in Counter(transitions).items()
    ]
    edges_df = spark.createDataFrame(
        weighted_edges, "source string, target string, weight bigint"
    )
    with default_settings(
        spark, {BROADCAST_LIMIT_SETTING: "0", HOT_KEY_SETTING: hot_key_rows}
    ):
        scores = dict(graphs.compute_page_rank(edges_df, iterations=6).collect())
    assert scores == pytest.approx(
        compute_expected_page_rank(transitions, iterations=6), rel=1e-9
    )


def test_page_rank_iteration_does_not_shuffle_or_sort_cached_edges(spark):
    edges_df = spark.range(9).selectExpr(
        "id from_id", "0L slice", "id to_id", "1L slices", "1d share"
    )
    scores_df = spark.range(9).selectExpr("id", "1L slices", "1d score")
    with (
        default_settings(spark, {BROADCAST_LIMIT_SETTING: "0"}),
        graphs._cache_links_for_joins(Materialized(edges_df)) as cached_edges,
    ):
        plan = (
            graphs._propagate_scores(scores_df, cached_edges)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    plan_above_cache = plan.partition("InMemoryRelation")[0]
    assert plan_above_cache.count("Exchange hashpartitioning(from_id") == 1
    assert plan_above_cache.count("Sort [from_id") == 1


def test_empty_graph_returns_no_ranks_and_only_origin_distance(spark):
    edges_df = spark.createDataFrame([], "source string, target string, weight bigint")
    assert_rows(graphs.compute_page_rank(edges_df), [])
    assert_rows(graphs.shortest_path_lengths(edges_df, "home"), [("home", 0)])


def test_finds_shortest_path_lengths_without_depth_limit(spark):
    chain = [str(n) for n in range(12)]
    edges = [
        *pairwise(chain),
        ("11", "0"),
        ("3", "3"),
        ("9", "side"),
        ("1", "side"),
        ("out", "0"),
    ]
    edges_df = spark.createDataFrame(edges, "source string, target string")
    expected = [*((node, int(node)) for node in chain), ("side", 2), ("out", None)]
    assert_rows(graphs.shortest_path_lengths(edges_df, "0"), expected)


@pytest.mark.parametrize("links_per_task", [50, 1000])
def test_component_root_is_min_node_for_long_chains_across_partitions(
    spark, links_per_task
):
    nodes = Random(1).sample(range(10**12), 400)
    chains = [nodes[:300], nodes[300:398], nodes[398:]]
    edges = [edge for chain in chains for edge in pairwise(chain)]
    edges_df = spark.createDataFrame(edges, "source bigint, target bigint").repartition(
        8
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_rows(graphs.find_component_roots(edges_df, links_per_task), expected)
