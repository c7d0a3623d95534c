"""Item-to-item recommendations, scored by co-occurrence with the products in a visitor's history.

The item-item score matrix is partitioned by candidate into dense tiles of bounded size. Each task
scores a group of visitors against a tile and emits only the top candidates per visitor, so the
full per-visitor scores are never shuffled.
"""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, desc, explode, expr, lit, pmod, xxhash64

from shoptrail.operators.baskets import Baskets, symmetrize_overlaps
from shoptrail.operators.kernels import TILE_SCHEMA, as_tile, best_in_tiles
from shoptrail.operators.skew import top_n_per_key
from shoptrail.settings import changed_settings
from shoptrail.sources.workspace import Materialized

TOP_K = 10
TILE_CELLS = 1 << 20
VISITOR_GROUP_BYTES = 2 << 20

# Added to a product's visitor count, so that a few chance co-occurrences do not score highly.
_SHRINKAGE = 5
# Scores are scaled to integers, so sums and ties do not depend on summation order.
_SCORE_SCALE = 10**12
_EXCLUSION_SCORE = -(2**62)
# Sentinel item applied to all visitors. Adds each product's visitor count, only as a tiebreaker.
_POPULARITY_ITEM_ID = -1

# Each row contains a whole tile, so keep the Arrow batches sent to Python small.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}

_SCORED_SCHEMA = "visitor string, item bigint, points bigint"


def _compute_item_scores(baskets: Baskets) -> DataFrame:
    """Score item pairs by shared visitor fraction, and add self-exclusion and popularity scores."""
    pairs = baskets.describe(symmetrize_overlaps(baskets.overlaps(min_together=1)), "")
    shared_fraction = col("together") / (col("baskets") + _SHRINKAGE)
    pair_scores = pairs.select(
        "item", "other_item", ceil(shared_fraction * _SCORE_SCALE)
    )
    self_exclusions = baskets.catalogue.frame.select(
        "item", "item", lit(_EXCLUSION_SCORE)
    )
    popularity = baskets.catalogue.frame.select(
        lit(_POPULARITY_ITEM_ID), "item", "baskets"
    )
    return (
        pair_scores.union(self_exclusions)
        .union(popularity)
        .toDF("voter", "item", "points")
    )


def recommend(
    history: DataFrame,
    places: int = TOP_K,
    tile_cells: int = TILE_CELLS,
    visitor_group_bytes: int = VISITOR_GROUP_BYTES,
) -> DataFrame:
    """Return each visitor's top ``places`` unseen products from those in ``history``.

    All co-occurrences count, and products with none rank last, by popularity. Each task holds
    ``tile_cells`` 8-byte scores and ``visitor_group_bytes`` of baskets; neither affects the result.
    """
    baskets = Baskets(history)
    tile_count = math.ceil(baskets.catalogue.rows**2 / tile_cells) or 1
    item_scores = _compute_item_scores(baskets).withColumn(
        "tile", pmod(xxhash64("item"), tile_count)
    )
    tiles = Materialized(item_scores.groupBy("tile").applyInArrow(as_tile, TILE_SCHEMA))
    candidates = (
        baskets.crowds(visitor_group_bytes)
        .withColumn("tile", explode(expr(f"sequence(0L, {tile_count - 1})")))
        .join(tiles.lookup, "tile")
        .mapInArrow(
            partial(best_in_tiles, places=places, for_all=_POPULARITY_ITEM_ID),
            _SCORED_SCHEMA,
        )
    )
    ranked = top_n_per_key(candidates, ["visitor"], [desc("points"), "item"], places)
    with changed_settings(history.sparkSession, _SMALL_ARROW_BATCH_CONF):
        recommendations = Materialized(ranked).frame
    score = (col("points") / _SCORE_SCALE).alias("score")
    return baskets.describe(recommendations, "").select(
        "visitor", "place", "product", score
    )
