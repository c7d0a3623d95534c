"""Iterative graph algorithms on edge DataFrames with ``source`` and ``target`` columns.

Results are checkpointed to shared storage every few iterations, which truncates query plans and
limits recomputation after an executor is lost.
"""

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from itertools import batched, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
)

from shoptrail.operators.kernels import STAR_SCHEMA, contract_to_stars
from shoptrail.operators.merges import union_all
from shoptrail.operators.skew import hot_key_rows, skew_join
from shoptrail.settings import default_settings
from shoptrail.sources.workspace import Materialized

DAMPING = 0.85
RANK_ITERATIONS = 20
LINKS_PER_TASK = 1 << 20

_CHECKPOINT_INTERVAL = 5
_TELEPORT_NODE_ID = -1
_SALTED_JOIN_KEY = ["from_id", "slice"]
# A few scores fan out to many links, so shuffle size underestimates the next iteration's work.
_SMALL_SHUFFLE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k"}


def _create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    columns = (lit(value).alias(name) for name, value in values.items())
    return spark.range(1, numPartitions=1).select(*columns)


def _join_links(
    nodes: DataFrame, links: Materialized, on: Column, how: str = "inner"
) -> DataFrame:
    """Join a per-node aggregate with links; see ``skew_join`` for why it is rebalanced."""
    return (nodes if links.is_small else nodes.hint("rebalance")).join(
        links.lookup, on, how
    )


def _salt_bucket_count(link_count: Column, spark: SparkSession) -> Column:
    """Return the number of salt buckets (``slices``) a node needs to avoid a hot join key."""
    return (floor(link_count / max(1, hot_key_rows(spark))) + 1).alias("slices")


def _index_nodes(edges: DataFrame, damping: float) -> Materialized:
    """Give each node an ``id``, ``outgoing`` weight, ``withheld`` score fraction and ``slices``."""
    endpoints = expr("stack(2, source, weight, target, NULL) AS (node, weight)")
    teleport_prob = when(isnull("outgoing"), 1.0).otherwise(1 - damping)
    return Materialized(
        edges.select(endpoints)
        .groupBy("node")
        .agg(
            F.sum("weight").alias("outgoing"),
            _salt_bucket_count(F.count("weight"), edges.sparkSession),
        )
        .withColumns({"id": monotonically_increasing_id(), "withheld": teleport_prob}),
        pool=avg("withheld"),
    )


def _build_transition_links(
    edges: DataFrame, nodes: Materialized, damping: float
) -> DataFrame:
    """Build the salted links, each with its transition probability (``share``).

    Score from random jumps and dangling nodes is redistributed evenly over all nodes. A virtual
    teleport node holds that amount one iteration ahead, so each iteration is just a join and an
    aggregation, with no global sum.
    """
    teleport_id = lit(_TELEPORT_NODE_ID)
    teleport_buckets = _salt_bucket_count(lit(nodes.rows), edges.sparkSession)
    sources = nodes.lookup.selectExpr(
        "node source", "id from_id", "slices cut", "outgoing"
    )
    targets = nodes.lookup.selectExpr("node target", "id to_id", "slices", "withheld")
    transition_prob = (damping * col("weight") / col("outgoing")).alias("share")
    uniform_prob = lit(1 / nodes.rows)
    from_teleport = nodes.frame.select(
        teleport_id, teleport_buckets, "id", "slices", uniform_prob, "withheld"
    )
    to_nodes = (
        edges.join(sources, "source")
        .join(targets, "target")
        .select("from_id", "cut", "to_id", "slices", transition_prob, "withheld")
        .union(from_teleport)
        .withColumn("slice", pmod(F.hash("to_id"), "cut"))
    )
    teleport_prob = F.sum(col("share") * col("withheld"))
    to_teleport = to_nodes.groupBy(*_SALTED_JOIN_KEY).agg(
        teleport_id, teleport_buckets, teleport_prob
    )
    return to_nodes.select(*_SALTED_JOIN_KEY, "to_id", "slices", "share").union(
        to_teleport
    )


@contextmanager
def _cache_links_for_joins(links: Materialized) -> Iterator[DataFrame]:
    """Yield links for repeated salted joins: broadcast if small, else shuffled and sorted once."""
    if links.is_small:
        yield links.lookup
        return
    num_partitions = int(
        links.frame.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    cached_links = (
        links.frame.repartition(num_partitions, *_SALTED_JOIN_KEY)
        .sortWithinPartitions(*_SALTED_JOIN_KEY)
        .persist()
    )
    try:
        # Later query plans only see the cache's partitioning once it is materialized.
        cached_links.count()
        yield cached_links.hint("merge")
    finally:
        cached_links.unpersist()


def _propagate_scores(scores: DataFrame, links: DataFrame) -> DataFrame:
    """Run one iteration: replicate scores across salt buckets, join links and sum per target."""
    salted_scores = scores.selectExpr(
        "id AS from_id", "explode(sequence(0, slices - 1)) AS slice", "score"
    )
    by_target = salted_scores.join(links, _SALTED_JOIN_KEY).groupBy(
        expr("to_id AS id"), "slices"
    )
    return by_target.agg(expr("sum(score * share) AS score"))


def compute_page_rank(
    edges: DataFrame, iterations: int = RANK_ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from edges with a ``weight`` column.

    Iterations use numeric IDs instead of potentially long node names and shuffle only the scores.
    """
    spark = edges.sparkSession
    with Materialized(edges) as weighted_edges:
        nodes = _index_nodes(weighted_edges.frame, damping)
        if not nodes.rows:
            return nodes.frame.select("node", lit(0.0).alias("score"))
        stored_links = Materialized(
            _build_transition_links(weighted_edges.frame, nodes, damping)
        )

    teleport_buckets = _salt_bucket_count(lit(nodes.rows), spark)
    teleport_node = _create_single_row_df(
        spark,
        id=_TELEPORT_NODE_ID,
        slices=teleport_buckets,
        score=nodes.metrics["pool"],
    )
    checkpoint = Materialized(
        teleport_node.union(nodes.frame.select("id", "slices", lit(1 / nodes.rows)))
    )
    with (
        stored_links,
        _cache_links_for_joins(stored_links) as links,
        default_settings(spark, _SMALL_SHUFFLE_CONF),
    ):
        for iteration_batch in batched(range(iterations), _CHECKPOINT_INTERVAL):
            scores = checkpoint.frame
            for _ in iteration_batch:
                scores = _propagate_scores(scores, links)
            with checkpoint:
                checkpoint = Materialized(scores)
    return checkpoint.frame.join(nodes.lookup, "id").select("node", "score")


def _min_depth_per_node(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy("node").agg(F.min("depth").alias("depth"))


def _expand_frontier(visited: DataFrame, links: Materialized, level: int) -> DataFrame:
    """Add the frontier's unvisited neighbours to ``visited`` at depth ``level``."""
    join_condition = expr(f"node = source AND depth = {level - 1}")
    endpoints = expr(f"stack(2, node, depth, target, {level}) AS (node, depth)")
    expanded = _join_links(visited, links, join_condition, "left").select(endpoints)
    return _min_depth_per_node(expanded.filter(isnotnull("node")))


def shortest_path_lengths(edges: DataFrame, origin: str) -> DataFrame:
    """Return each ``node`` with its distance (``depth``) from ``origin``, or null if unreachable.

    Runs a breadth-first search until a level finds no new nodes. Every few levels, visited nodes
    are checkpointed and their incoming links pruned, so deep levels only process what remains.
    """
    links = all_links = Materialized(edges.select("source", "target"))
    all_nodes = all_links.frame.select(explode(array("source", "target")), lit(None))
    frontier = _create_single_row_df(edges.sparkSession, node=origin, depth=0)
    visited_dfs = []
    for levels in batched(count(1), _CHECKPOINT_INTERVAL):
        with nullcontext() if links is all_links else links:
            for level in levels:
                frontier = _expand_frontier(frontier, links, level)
            visited = Materialized(frontier, deepest=F.max("depth"))
            visited_dfs.append(visited.frame)
            if visited.metrics["deepest"] < levels[-1]:
                return _min_depth_per_node(union_all([*visited_dfs, all_nodes]))
            frontier = visited.frame.filter(col("depth") == levels[-1])
            remaining_links = links.frame.join(
                visited.lookup, expr("target = node"), "left_anti"
            )
            links = Materialized(remaining_links)


def _with_min_neighbour(links: DataFrame, of: str) -> DataFrame:
    min_neighbours = links.groupBy(col("high").alias(of)).agg(
        F.min("low").alias("lowest")
    )
    return skew_join(links, min_neighbours, [of], "left")


def _run_star_contraction(links: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step; ``moved`` flags links changed by either."""
    low, min_neighbour = col("low"), col("lowest")
    large_star = (
        _with_min_neighbour(links, of="low")
        .groupBy("high", coalesce(min_neighbour, low).alias("low"))
        .agg(bool_or(min_neighbour.isNotNull()).alias("moved"))
    )
    new_high = when(low == min_neighbour, col("high")).otherwise(low)
    return (
        _with_min_neighbour(large_star, of="high")
        .groupBy(new_high.alias("high"), min_neighbour.alias("low"))
        .agg(bool_or(col("moved") | (low != min_neighbour)).alias("moved"))
    )


def _contract_partitions(edges: DataFrame) -> Materialized:
    return Materialized(edges.mapInArrow(contract_to_stars, STAR_SCHEMA))


def find_component_roots(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to the smallest node (``root``) in its connected component.

    Nodes must be integers. Each partition is first contracted locally. Few links remain, so they
    are coalesced to about ``links_per_task`` per partition and contracted again. The result goes
    through the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which converges in few iterations even on long chains.
    """
    with _contract_partitions(edges.select("source", "target")) as stars:
        links = _contract_partitions(
            stars.frame.coalesce(stars.rows // links_per_task + 1)
        )
    converged = not links.rows
    while not converged:
        with links as previous:
            links = Materialized(
                _run_star_contraction(previous.frame), moved=bool_or("moved")
            )
        converged = not links.metrics["moved"]
    return links.frame.select(col("high").alias("node"), col("low").alias("root"))
