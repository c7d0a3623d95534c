"""Market basket analysis: product co-occurrences, product families and association rules."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    stack,
    struct,
    xxhash64,
)

from shoptrail.functions.times import int_div
from shoptrail.operators.graphs import find_component_roots
from shoptrail.operators.kernels import COOCCURRENCE_SCHEMA, upper_product_cells
from shoptrail.operators.metrics import count_rows
from shoptrail.operators.skew import sort_aggregate, top_n_per_key, with_group_total
from shoptrail.sources.workspace import Materialized

BLOCK_ITEMS = 4096
MIN_COOCCURRENCES = 2

# Baskets are small but expensive to process, so adaptive execution would use too few tasks.
_BLOCK_BYTES_PER_TASK = 16 << 20


def _select_visitor_products(clicks: DataFrame) -> DataFrame:
    return clicks.select("visitor", "product").dropna()


class Baskets:
    """Each visitor's set of products, as a sparse binary visitor-product matrix.

    ``catalogue`` maps each product to an ``item`` ID, assigned in name order, and its ``baskets``
    count. ``blocks`` holds the baskets, split into blocks of at most ``block_items`` items to bound
    row size even for crawlers. ``tasks`` is the target parallelism for processing them.
    """

    def __init__(self, clicks: DataFrame, block_items: int = BLOCK_ITEMS):
        interactions = _select_visitor_products(clicks)
        products = interactions.select("product").distinct().orderBy("product")
        with Materialized(
            products.withColumn("item", monotonically_increasing_id())
        ) as item_ids:
            blocks = Materialized(
                sort_aggregate(
                    interactions.join(item_ids.lookup, "product"),
                    ["visitor", int_div("item", block_items).alias("block")],
                    collect_set("item").alias("items"),
                ),
                last_block=F.max("block"),
            )
            basket_items = blocks.frame.select(explode("items").alias("item"))
            basket_counts = count_rows(basket_items, ["item"], "baskets")
            self.catalogue = Materialized(item_ids.lookup.join(basket_counts, "item"))
        self.blocks = blocks.frame
        self._bytes = blocks.bytes
        self._has_several_blocks = bool(blocks.metrics["last_block"])
        default_parallelism = clicks.sparkSession.sparkContext.defaultParallelism
        self.tasks = max(default_parallelism, blocks.bytes // _BLOCK_BYTES_PER_TASK)

    def whole(self) -> DataFrame:
        """Merge each visitor's blocks into one ``items`` array, bounded by the catalogue size."""
        by_visitor = self.blocks.repartition(self.tasks, "visitor").groupBy("visitor")
        return by_visitor.agg(flatten(collect_list("items")).alias("items"))

    def crowds(self, group_bytes: int) -> DataFrame:
        """Group full baskets into ``crowd`` arrays of about ``group_bytes``, one per partition."""
        group_count = max(self.tasks, math.ceil(self._bytes / group_bytes))
        return (
            self.whole()
            .withColumn("crowd_no", pmod(xxhash64("visitor"), group_count).cast("int"))
            .repartitionById(group_count, "crowd_no")
            .groupBy("crowd_no")
            .agg(collect_list(struct("visitor", "items")).alias("crowd"))
            .select("crowd")
        )

    def overlaps(self, min_together: int = MIN_COOCCURRENCES) -> DataFrame:
        """Return exact co-occurrence counts (``together``) for pairs ``item`` < ``other_item``.

        This multiplies the matrix's transpose by the matrix. Each task multiplies its own blocks
        and emits only partial sums. Multiplying a block by itself needs no join; only different
        blocks of the same basket are joined, and those pairs are distributed across many tasks.
        """
        block_pairs = self.blocks.selectExpr("items", "items AS other_items")
        if self._has_several_blocks:
            right = self.blocks.toDF("visitor", "other_block", "other_items")
            cross_block_pairs = self.blocks.join(right, "visitor").filter(
                "block < other_block"
            )
            block_pairs = block_pairs.union(
                cross_block_pairs.select("items", "other_items")
            )
        return (
            block_pairs.repartition(self.tasks)
            .mapInArrow(upper_product_cells, COOCCURRENCE_SCHEMA)
            .groupBy("item", "other_item")
            .agg(F.sum("together").alias("together"))
            .filter(col("together") >= min_together)
        )

    def describe(self, df: DataFrame, *prefixes: str, how: str = "inner") -> DataFrame:
        """Add ``<prefix>product`` and ``<prefix>baskets`` for each ``<prefix>item`` column."""
        for prefix in prefixes:
            prefixed_columns = (prefix + name for name in self.catalogue.frame.columns)
            df = df.join(
                self.catalogue.lookup.toDF(*prefixed_columns), f"{prefix}item", how
            )
        return df


def symmetrize_overlaps(overlaps: DataFrame) -> DataFrame:
    """Emit each co-occurring item pair in both directions."""
    both_directions = stack(lit(2), "item", "other_item", "other_item", "item")
    return overlaps.select(both_directions.alias("item", "other_item"), "together")


def _union_size() -> Column:
    return col("baskets") + col("other_baskets") - col("together")


def find_similar_products(
    baskets: Baskets, places: int = 10, min_cooccurrences: int = MIN_COOCCURRENCES
) -> DataFrame:
    """Return each product's top ``places`` neighbours by Jaccard similarity of visitor sets."""
    pairs = baskets.describe(
        symmetrize_overlaps(baskets.overlaps(min_cooccurrences)), "", "other_"
    )
    similarity = (col("together") / _union_size()).alias("similarity")
    scored_pairs = pairs.select("item", "other_item", "together", similarity)
    top_pairs = top_n_per_key(
        scored_pairs, ["item"], [desc("similarity"), "other_item"], places
    )
    return baskets.describe(top_pairs, "", "other_").selectExpr(
        "product", "place", "other_product", "together AS shared_visitors", "similarity"
    )


def find_product_families(
    baskets: Baskets,
    min_cooccurrences: int = MIN_COOCCURRENCES,
    min_similarity: Fraction = Fraction(1, 20),
) -> DataFrame:
    """Find connected components of similar products; ``family`` is the smallest product in each."""
    edges = (
        baskets.describe(baskets.overlaps(min_cooccurrences), "", "other_")
        .filter(
            _meets_ratio_threshold(col("together"), min_similarity, of=_union_size())
        )
        .select(col("item").alias("source"), col("other_item").alias("target"))
    )
    roots = find_component_roots(edges).withColumnRenamed("node", "item")
    members = baskets.catalogue.frame.join(roots, "item", "left").select(
        "product", coalesce("root", "item").alias("family_item"), lit(1).alias("one")
    )
    members_with_size = with_group_total(members, ["family_item"], "one", "family_size")
    return baskets.describe(members_with_size, "family_").select(
        "product", col("family_product").alias("family"), "family_size"
    )


def _meets_ratio_threshold(count: Column, threshold: Fraction, of: Column) -> Column:
    """Check ``count / of >= threshold`` with integer arithmetic, so exact matches always pass."""
    return count * threshold.denominator >= of * threshold.numerator


def _find_frequent_triples(
    baskets: Baskets, pairs: DataFrame, min_together: int
) -> DataFrame:
    """Find itemsets ``a`` < ``b`` < ``c`` that occur in at least ``min_together`` baskets.

    Itemsets are extended only through frequent ``pairs``, which prunes triples that cannot be
    frequent. Only frequent items remain in a basket, and the support threshold bounds their number.
    Work is partitioned by visitor and first item, so a large basket's triples span many tasks.
    """
    adjacency = Materialized(
        pairs.groupBy("item").agg(collect_list("other_item").alias("higher"))
    )

    def extend_itemsets(df: DataFrame, item_col: str, min_remaining: int) -> DataFrame:
        return (
            df.filter(size("items") > min_remaining)
            .withColumn(item_col, explode("items"))
            .join(adjacency.lookup.toDF(item_col, "higher"), item_col)
            .withColumn("items", array_intersect("higher", "items"))
            .drop("higher")
        )

    prefixes = extend_itemsets(baskets.whole(), "a", min_remaining=2).repartition(
        baskets.tasks, "visitor", "a"
    )
    return (
        extend_itemsets(prefixes, "b", min_remaining=1)
        .select("a", "b", explode("items").alias("c"))
        .groupBy("a", "b", "c")
        .agg(F.count("*").alias("together"))
        .filter(col("together") >= min_together)
    )


def mine_association_rules(
    clicks: DataFrame,
    min_support: Fraction = Fraction(1, 1000),
    min_confidence: Fraction = Fraction(1, 5),
) -> DataFrame:
    """Mine association rules with one or two antecedent products and a single consequent.

    A rule must occur in at least two baskets and in at least ``min_support`` of all baskets.
    """
    with Materialized(_select_visitor_products(clicks).distinct()) as interactions:
        total_baskets = interactions.frame.select("visitor").distinct().count()
        min_together = max(MIN_COOCCURRENCES, math.ceil(total_baskets * min_support))
        basket_counts = count_rows(interactions.frame, ["product"], "baskets")
        with Materialized(
            basket_counts.filter(col("baskets") >= min_together)
        ) as frequent:
            baskets = Baskets(
                interactions.frame.join(frequent.lookup, "product", "left_semi")
            )
    pairs = Materialized(baskets.overlaps(min_together))

    pair_rules = symmetrize_overlaps(pairs.frame).toDF(
        "if_item", "then_item", "together"
    )
    rule_items = stack(lit(3), *"abc", *"acb", *"bca").alias(
        "if_item", "and_item", "then_item"
    )
    triple_rules = (
        _find_frequent_triples(baskets, pairs.frame, min_together)
        .select(rule_items, "together")
        .join(
            pairs.lookup.toDF("if_item", "and_item", "pair_baskets"),
            ["if_item", "and_item"],
        )
    )
    rules = pair_rules.unionByName(
        baskets.describe(triple_rules, "and_"), allowMissingColumns=True
    )

    antecedent_count = coalesce("pair_baskets", "if_baskets")
    confidence = col("together") / antecedent_count
    return (
        baskets.describe(rules, "if_", "then_")
        .filter(
            _meets_ratio_threshold(col("together"), min_confidence, of=antecedent_count)
        )
        .select(
            "if_product",
            "and_product",
            "then_product",
            col("together").alias("basket_count"),
            confidence.alias("confidence"),
            (confidence * total_baskets / col("then_baskets")).alias("lift"),
        )
    )
