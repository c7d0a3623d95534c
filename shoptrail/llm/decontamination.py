"""Detect documents that overlap a benchmark, allowing for word substitutions.

A *spaced seed* hashes the words at a mask's 1 positions and ignores those at its 0 positions (Ma et
al., "PatternHunter", 2002). For any placement of the substitutions, at least one mask fits inside
the overlap and skips them all, so joining both sides on their seeds has no false negatives.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnotnull,
    shiftright,
    sort_array,
    struct,
)

from shoptrail.llm.arrays import hash_multiplier, mix64, split_batches
from shoptrail.llm.documents import (
    ROW_KEY_COLUMNS,
    join_on_row_key,
    row_key,
    materialize_with_cleanup,
    valid_utf8_text,
)
from shoptrail.llm.texts import WordTokens
from shoptrail.sources.workspace import Materialized

_SEED_FIELDS = "seed bigint, position bigint, n_words bigint, context array<bigint>"
_FILTER_SHIFTS = (0, 18, 36)
_FILTER_BITS_PER_SEED = 256
_MAX_FILTER_BITS = 1 << 28
_SEEDS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed scheme for overlaps of ``window`` aligned words with up to ``substitutions`` mismatches.

    Raises ``ValueError`` if the masks could miss such an overlap.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "111010111", "111010000111")

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(positions.isdisjoint(substituted) for positions in placements):
                raise ValueError(f"no mask steps over replaced words at {substituted}")

    @property
    def lead(self) -> int:
        """Maximum offset, in words, of a seed from the start of an overlap that contains it."""
        return self.window - min(map(len, self.masks))


def _probe_bloom_filter(bitmap: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that pass the Bloom filter."""
    indices = np.arange(len(seeds))
    for shift in _FILTER_SHIFTS:
        bit_index = (seeds >> shift) & (8 * len(bitmap) - 1)
        passed = np.flatnonzero(
            bitmap[bit_index >> 3] >> (bit_index & 7).astype(np.uint8) & 1
        )
        indices, seeds = indices[passed], seeds[passed]
    return indices


def _build_bloom_filter(seeds: Materialized) -> Broadcast:
    """Broadcast a Bloom filter of ``seeds`` (up to 32 MB) to prune most non-matches before the join."""
    num_bits = min(
        1 << (_FILTER_BITS_PER_SEED * (seeds.rows + 1)).bit_length(), _MAX_FILTER_BITS
    )
    bit_indices = [
        shiftright("seed", shift).bitwiseAND(num_bits - 1) for shift in _FILTER_SHIFTS
    ]
    nonzero_cells = (
        seeds.frame.select(explode(array(*bit_indices)).alias("place"))
        .groupBy(expr("place div 64 AS cell"))
        .agg(expr("bit_or(shiftleft(1L, int(place % 64))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, "<i8")
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return seeds.frame.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def _hash_with_mask(mask: str, word_hashes: np.ndarray) -> np.ndarray:
    num_seeds = max(0, len(word_hashes) - len(mask) + 1)
    offsets = [offset for offset, bit in enumerate(mask) if bit == "1"]
    return mix64(
        sum(word_hashes[i : i + num_seeds] * hash_multiplier(i) for i in offsets)
    ).view(np.int64)


def _generate_seed_batches(
    batches: Iterable[pa.RecordBatch], scheme: SpacedSeeds, wanted: Broadcast | None
) -> Iterator[pa.RecordBatch]:
    """Yield batches of seeds with their context word hashes, null-padded beyond the text bounds."""
    for batch in split_batches(batches, "text"):
        words = WordTokens.folded(batch["text"])
        row_keys = batch.drop_columns("text")
        word_hashes = words.codes()
        for mask in scheme.masks:
            seeds = _hash_with_mask(mask, word_hashes)
            hits = (
                np.arange(len(seeds))
                if wanted is None
                else _probe_bloom_filter(wanted.value, seeds)
            )
            hits = hits[
                hits + len(mask)
                <= words.bounds[words.bounds.searchsorted(hits, "right")]
            ]
            for offset in range(0, len(hits), _SEEDS_PER_BATCH):
                positions = hits[offset : offset + _SEEDS_PER_BATCH]
                text_indices = words.bounds.searchsorted(positions, "right") - 1
                start = words.bounds[text_indices]
                stop = words.bounds[text_indices + 1]
                context_indices = positions[:, None] + np.arange(
                    -scheme.lead, scheme.window
                )
                out_of_bounds = (context_indices < start[:, None]) | (
                    context_indices >= stop[:, None]
                )
                context_hashes = word_hashes.view(np.int64).take(
                    context_indices.ravel(), mode="clip"
                )
                context = pa.ListArray.from_arrays(
                    np.arange(len(positions) + 1) * context_indices.shape[1],
                    pa.array(context_hashes, mask=out_of_bounds.ravel()),
                )
                yield pa.record_batch(
                    [
                        *row_keys.take(text_indices).columns,
                        seeds[positions],
                        positions - start,
                        stop - start,
                        context,
                    ],
                    names=[
                        *row_keys.schema.names,
                        "seed",
                        "position",
                        "n_words",
                        "context",
                    ],
                )


def _extract_seeds(
    texts: DataFrame, scheme: SpacedSeeds, wanted: Broadcast | None = None
) -> DataFrame:
    key_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in texts.drop("text").dtypes
    )
    kernel = partial(_generate_seed_batches, scheme=scheme, wanted=wanted)
    return texts.mapInArrow(kernel, f"{key_schema}, {_SEED_FIELDS}")


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, scheme: SpacedSeeds
) -> DataFrame:
    """Return the word range ``[start, stop)`` for each overlapping document and benchmark item."""
    text = valid_utf8_text().alias("text")
    benchmark_seeds = materialize_with_cleanup(
        _extract_seeds(benchmark.select("item_id", text).distinct(), scheme)
    )
    doc_seeds = _extract_seeds(
        docs.select(*row_key(), text), scheme, _build_bloom_filter(benchmark_seeds)
    )
    benchmark_lookup = benchmark_seeds.lookup.selectExpr(
        "seed",
        "item_id",
        "context AS expected",
        f"int(least(n_words, {scheme.window})) AS width",
        f"if(n_words < {scheme.window}, 0, {scheme.substitutions}) AS allowed",
    )
    # An out-of-bounds position in either text makes the sum null, which filters out that window.
    matching_shifts_sql = f"""filter(sequence(0, {scheme.lead}), shift -> allowed >= aggregate(
        sequence(shift, shift + width - 1), 0, (n, i) -> n + int(context[i] != expected[i])))"""
    start = col("position") + col("shift") - scheme.lead
    return (
        doc_seeds.join(benchmark_lookup, "seed")
        .withColumn("shift", explode(expr(matching_shifts_sql)))
        .groupBy(*ROW_KEY_COLUMNS, "item_id")
        .agg(F.min(start).alias("start"), F.max(start + col("width")).alias("stop"))
    )


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, scheme: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add a ``contaminated`` flag and an ``overlaps`` column listing the matching benchmark items.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are case-insensitive alphanumeric
    runs. ``overlaps`` has one entry per ``item_id``, sorted, with the word range ``[start, stop)``
    that spans all of that item's overlaps. An item shorter than the window must match exactly and
    in full; one shorter than every mask is too short to indicate contamination and never matches.

    Null and empty texts on either side never match, and long texts are not truncated. IDs may be
    null, and tied items are all listed. Duplicate documents get the same result, and duplicate
    items count once. Existing columns with the output names are overwritten. An empty benchmark
    flags no documents, and an empty input returns an empty DataFrame.
    """
    overlaps = sort_array(collect_list(struct("item_id", "start", "stop")))
    doc_overlaps = (
        _find_overlaps(docs, benchmark, scheme)
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(overlaps.alias("overlaps"))
    )
    return join_on_row_key(docs, doc_overlaps.hint("rebalance")).withColumns(
        {
            "overlaps": coalesce("overlaps", array()),
            "contaminated": isnotnull("overlaps"),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, scheme: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that :func:`mark_contamination` would flag, leaving all columns unchanged."""
    contaminated_keys = materialize_with_cleanup(
        _find_overlaps(docs, benchmark, scheme).select(*ROW_KEY_COLUMNS).distinct()
    )
    return join_on_row_key(docs, contaminated_keys.lookup, how="left_anti")
