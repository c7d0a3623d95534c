"""Mix data sources to target weights by allocating fixed-size token blocks.

Each source's documents are shuffled and concatenated into a circular token stream, which is read
in fixed-size blocks. The Sainte-Laguë method assigns each block of the mix to the source with the
highest quotient target / (2 * allocated blocks + 1). Consecutive blocks in that order form a shard,
so every shard has integer quotas close to the weights and rounding errors do not accumulate across
shards. Each source fills its quotas starting from a block of its stream chosen by the seed.

Only one row per source is collected to the driver; documents are assigned on the executors.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from shoptrail.llm.documents import (
    ROW_KEY_COLUMNS,
    join_on_row_key,
    row_key,
    materialize_with_cleanup,
    text_bytes,
    make_text_udf,
)
from shoptrail.llm.texts import WordTokens
from shoptrail.operators.skew import skew_join, with_preceding_aggregates

type Weights = Mapping[str | None, float] | Callable[
    [list[str | None]], Sequence[float]
]

_ROWS_PER_CHUNK = 256
_BISECTION_STEPS = 60


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` is either a mapping from source to weight (unlisted sources are excluded) or a
    function that takes all sources (sorted by code point, nulls last) and returns their weights.
    The mix is ``budget`` times the corpus size, and each document appears at most ``max_epochs``
    times.
    """

    weights: Weights
    budget: float = 1.0
    max_epochs: int = 3
    block_tokens: int = 64
    shard_blocks: int = 1 << 18
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.budget < 0
            or min(self.max_epochs, self.block_tokens, self.shard_blocks) < 1
        ):
            raise ValueError(
                "the budget cannot be negative; epochs, blocks and shards start at 1"
            )

    def weights_of(self, sources: list[str | None]) -> np.ndarray:
        """Return the validated weight of each source."""
        if callable(self.weights):
            weights = np.array(self.weights(sources), float)
        else:
            weights = np.array(
                [self.weights.get(source, 0) for source in sources], float
            )
        if len(weights) != len(sources) or not np.all(
            np.isfinite(weights) & (weights >= 0)
        ):
            raise ValueError("each source needs a finite weight of 0 or more")
        return weights


def allocate_capped_budget(
    weights: np.ndarray, caps: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate a budget by weight, redistributing any excess over a cap to the other sources."""
    targets = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        remaining = budget - targets[~is_active].sum()
        targets[is_active] = remaining * weights[is_active] / weights[is_active].sum()
        over_cap = targets > caps
        if not over_cap.any():
            break
        targets[over_cap], is_active = caps[over_cap], is_active & ~over_cap
    return targets


def apportion_sainte_lague(weights: np.ndarray, num_blocks: int) -> np.ndarray:
    """Return each source's block count under the Sainte-Lague method.

    Blocks go to the ``num_blocks`` highest quotients weight / 1, / 3, / 5, ..., with ties going to
    the first source. Bisection allocates most blocks in bulk, so only the last few are assigned
    individually.
    """
    allocated = np.zeros(len(weights), np.int64)
    if not num_blocks:
        return allocated
    shares = weights / weights.sum()
    low = 0.0
    high = float(num_blocks + len(weights))
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if np.rint(shares * mid).sum() <= num_blocks else (low, mid)
        )
    allocated += np.rint(shares * low * (1 - 1e-12)).astype(np.int64)
    for _ in range(num_blocks - allocated.sum()):
        allocated[np.argmax(weights / (2 * allocated + 1))] += 1
    return allocated


def _compute_shard_quotas(
    batches: Iterable[pa.RecordBatch],
    targets: np.ndarray,
    blocks: int,
    shard_blocks: int,
) -> Iterator[pa.RecordBatch]:
    for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
        offsets = apportion_sainte_lague(targets, shard * shard_blocks)
        quotas = (
            apportion_sainte_lague(targets, min(blocks, (shard + 1) * shard_blocks))
            - offsets
        )
        indices = np.flatnonzero(quotas)
        columns = [
            np.full_like(indices, shard),
            indices,
            offsets[indices],
            quotas[indices],
        ]
        yield pa.record_batch(
            columns, names=["shard", "number", "first_block", "quota"]
        )


def word_count() -> Column:
    """Return the number of words in ``text``."""
    count_udf = make_text_udf(
        lambda texts: pa.array(np.diff(WordTokens.of(texts).bounds)), "bigint"
    )
    return count_udf(text_bytes())


class Mixture:
    """A weighted mix of documents by ``source``, configured by a :class:`MixConfig`.

    ``size`` is a document's token count and defaults to its word count. ``sources`` holds each
    source's ``source_size``, ``target`` and ``blocks``; ``quotas`` holds its blocks per ``shard``.
    The selected blocks match each target to within about one block. The mix is deterministic for
    the same rows and seed.

    Null is treated as a regular source. Null and empty texts have size 0 and are never sampled;
    long texts span multiple blocks. Quotient ties go to the source that sorts first. IDs may be
    null. Duplicate rows are all counted, and the same range is sampled from each. Other columns are
    not read, and an empty DataFrame produces an empty mix.
    """

    def __init__(self, docs: DataFrame, config: MixConfig, size: Column | None = None):
        self._docs, self._recipe = docs, config
        size = greatest((word_count() if size is None else size).cast("bigint"), lit(0))
        source = col("source").cast("string").alias("source")
        self._sizes = materialize_with_cleanup(
            docs.select(*row_key("source"), "doc_id", source, size.alias("size"))
        )

        totals = self._sizes.frame.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        totals = totals.toArrow().sort_by("source")
        sizes = totals["source_size"].to_numpy()
        weights = config.weights_of(totals["source"].to_pylist())
        targets = allocate_capped_budget(
            weights, config.max_epochs * sizes, config.budget * sizes.sum()
        )
        blocks = math.ceil(targets.sum() / config.block_tokens)
        self._shards = math.ceil(blocks / config.shard_blocks)

        spark = docs.sparkSession
        plan_columns = [
            np.arange(len(sizes)),
            targets,
            apportion_sainte_lague(targets, blocks),
        ]
        names = [*totals.column_names, "number", "target", "blocks"]
        self._sources = materialize_with_cleanup(
            spark.createDataFrame(pa.table([*totals.columns, *plan_columns], names))
        )
        compute_quotas = partial(
            _compute_shard_quotas,
            targets=targets,
            blocks=blocks,
            shard_blocks=config.shard_blocks,
        )
        schema = "shard bigint, number bigint, first_block bigint, quota bigint"
        num_partitions = min(self._shards, spark.sparkContext.defaultParallelism) or 1
        quotas_df = spark.range(0, self._shards, 1, num_partitions).mapInArrow(
            compute_quotas, schema
        )
        self._quotas = quotas_df.join(self._sources.lookup, "number")
        self.sources = self._sources.frame.drop("number")
        self.quotas = self._quotas.select("shard", "source", "quota")

    def _with_plan(self, df: DataFrame) -> DataFrame:
        plans_df = self._sources.lookup.withColumnRenamed("source", "planned_source")
        return df.join(plans_df, expr("source <=> planned_source"))

    def _on_rings(self) -> DataFrame:
        """Return each distinct row's token offset (``begins``) from its source's first block."""
        seed = lit(self._recipe.seed)
        block_size = self._recipe.block_tokens
        distinct_df = (
            self._sizes.frame.filter("size > 0")
            .groupBy(*ROW_KEY_COLUMNS, "source")
            .agg(F.sum("size").alias("size"), count("*").alias("repeats"))
            .withColumn("lot", xxhash64(seed, *ROW_KEY_COLUMNS))
        )
        num_chunks = min(
            self._sizes.rows // _ROWS_PER_CHUNK, math.isqrt(self._sizes.rows)
        )
        chunk_id = shiftright("lot", 63 - num_chunks.bit_length())
        offsets_df = with_preceding_aggregates(
            distinct_df,
            ["source"],
            chunk_id,
            ["lot", *ROW_KEY_COLUMNS],
            F.sum,
            before=col("size"),
        )
        source_size = col("source_size")
        start = block_size * pmod(
            xxhash64(seed, "source"), ceil(source_size / block_size)
        )
        offset = pmod(coalesce("before", lit(0)) - start, source_size)
        return self._with_plan(offsets_df).withColumn("begins", offset)

    def _segments(self) -> DataFrame:
        """Return each row's token ranges that fall within a shard's quota, across all epochs.

        Rows and quotas are both intervals in a source's token stream. The range join runs as an
        equi-join on bins (``cell``) about one quota wide, keeping each match only in the bin where
        the overlap starts.
        """
        block_size = self._recipe.block_tokens
        epochs = self._recipe.max_epochs
        width = f"({block_size} * (blocks div {max(1, self._shards)} + 1))"

        def explode_bins(low: str, high: str) -> Column:
            return expr(
                f"explode(sequence({low} div {width}, ({high} - 1) div {width})) AS cell"
            )

        quotas_df = self._quotas.selectExpr(
            "*",
            f"first_block * {block_size} AS opens",
            f"(first_block + quota) * {block_size} AS closes",
        ).select("number", "shard", "opens", "closes", explode_bins("opens", "closes"))
        # Epoch (`lap`) -1 covers the tail of the row in which the first block starts.
        epochs_df = (
            self._on_rings()
            .withColumn("lap", expr(f"explode(sequence(-1, {epochs - 1}))"))
            .withColumn("begins", expr("begins + lap * source_size"))
            .selectExpr(
                "*",
                "greatest(begins, 0) AS low",
                f"least(begins + size, blocks * {block_size}, source_size * {epochs}) AS high",
            )
            .filter("low < high")
        )
        return (
            epochs_df.select("*", explode_bins("low", "high"))
            .join(materialize_with_cleanup(quotas_df).lookup, ["number", "cell"])
            .withColumns(
                {"low": greatest("low", "opens"), "high": least("high", "closes")}
            )
            .filter(f"low < high AND low div {width} = cell")
            .selectExpr(
                *ROW_KEY_COLUMNS,
                "shard",
                "(low - begins) div repeats AS start",
                "(high - begins) div repeats AS stop",
                "begins + size div 2 BETWEEN low AND high - 1 AS has_middle",
            )
        )

    def report(self) -> DataFrame:
        """Return each document's sampled token count (``taken``) and whole-document ``copies``."""
        aggs = expr("sum(stop - start) AS taken"), count_if("has_middle").alias(
            "copies"
        )
        sampled_df = self._segments().groupBy(*ROW_KEY_COLUMNS).agg(*aggs)
        counts_df = skew_join(
            self._sizes.frame, sampled_df, ROW_KEY_COLUMNS, "left"
        ).fillna(0, ["taken", "copies"])
        return self._with_plan(counts_df).select(
            "doc_id", "size", "source_size", "target", "taken", "source", "copies"
        )

    def segments(self) -> DataFrame:
        """Return the token-level mix, with one row per document segment assigned to a shard.

        Adds ``shard`` and the token range [``start``, ``stop``), replacing any existing columns
        with those names.
        """
        segments_df = self._segments().filter("start < stop").drop("has_middle")
        return join_on_row_key(self._docs, segments_df, "source", how="inner")

    def documents(self, placed: bool = True) -> DataFrame:
        """Return whole documents, once for each time their midpoint falls in a selected block.

        Each source deviates from its target by at most about one document. If ``placed`` is true,
        adds ``shard``, replacing any existing column with that name.
        """
        sampled_df = (
            self._segments().filter("has_middle").select(*ROW_KEY_COLUMNS, "shard")
        )
        return join_on_row_key(
            self._docs,
            sampled_df if placed else sampled_df.drop("shard"),
            "source",
            how="inner",
        )
