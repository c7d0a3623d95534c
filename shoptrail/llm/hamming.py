"""Link 64-bit codes within a given Hamming distance using the general pigeonhole principle.

Split the bits into parts and assign part i a threshold t[i] >= -1. If sum(t[i] + 1) = k + 1, two
codes within distance k differ in at most t[i] bits of some part i. Probing each part's index within
its threshold therefore finds all neighbours of a code. Thresholds are chosen per code to minimize
the estimated number of candidates; a threshold of -1 skips the part (Qin et al.,
"GPH: Similarity Search in Hamming Space", 2018).
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, posexplode

from shoptrail.llm.documents import materialize_with_cleanup
from shoptrail.sources.workspace import Materialized

BITS = 64
BUCKET_LIMIT = 512

# Each probe shuffles one row, which costs about as much as this many candidate comparisons.
_PROBE_COST = 20
_HISTOGRAM_BITS = 11
_PROBES_PER_BATCH = 1 << 18
_BUCKET_COLUMNS = ["key", "part"]


def _build_flip_masks(bits: Sequence[int], distances: Iterable[int]) -> np.ndarray:
    """Return all XOR masks that flip exactly d of the given bits, for each d in ``distances``."""
    bit_subsets = (
        subset for distance in distances for subset in combinations(bits, distance)
    )
    return np.array(
        [sum(1 << bit for bit in subset) for subset in bit_subsets], np.uint64
    ).view(np.int64)


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, distance) for distance in range(radius + 1))


def _extract_bits(codes: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    """Pack the selected bits of each code into the low bits of an integer."""
    return sum((codes >> bit & 1) << position for position, bit in enumerate(bits))


def _aggregate_counts(
    codes: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-shape count arrays that ``count_fn`` returns for each batch of codes."""
    zero_counts = count_fn(np.zeros(0, np.int64))

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(batch["code"].to_numpy()) for batch in batches), zero_counts
        ).ravel()
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts[cells].astype(np.int64)})

    partial_counts = codes.select("code").mapInArrow(
        count_partition, "cell bigint, n bigint"
    )
    total = np.zeros(zero_counts.shape)
    for cell, count in partial_counts.groupBy("cell").sum("n").collect():
        total.flat[cell] = count
    return total


def group_correlated_bits(cooccurrence: np.ndarray, num_parts: int) -> list[list[int]]:
    """Split the bits into parts of near-equal width, grouping correlated bits together.

    ``cooccurrence[i, j]`` is the fraction of codes with both bits set. Grouping concentrates the
    data skew in a few parts, which probing can skip, and keeps the other parts selective.
    """
    bit_means = np.diag(cooccurrence)
    stddev = np.sqrt(bit_means * (1 - bit_means)).clip(min=1e-9)
    abs_correlation = np.abs(cooccurrence - np.outer(bit_means, bit_means)) / np.outer(
        stddev, stddev
    )
    unassigned, groups = list(range(BITS)), []
    for remaining_parts in range(num_parts, 0, -1):
        group = []
        for _ in range(len(unassigned) // remaining_parts):
            group.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost thresholds ``[part, code]`` with full recall by dynamic programming.

    ``costs[part, t + 1, code]`` is the cost of threshold t, for t from -1 to the search distance.
    """
    num_parts, num_thresholds, num_codes = costs.shape
    min_costs, backpointers = costs[0], []
    for part in range(1, num_parts):
        options = [
            costs[part, : budget + 1] + min_costs[budget::-1]
            for budget in range(num_thresholds)
        ]
        min_costs = np.array([option.min(axis=0) for option in options])
        backpointers.append(np.array([option.argmin(axis=0) for option in options]))

    remaining_budget = np.full(num_codes, num_thresholds - 1)
    allocations = []
    for choice in reversed(backpointers):
        allocations.append(choice[remaining_budget, np.arange(num_codes)])
        remaining_budget = remaining_budget - allocations[-1]
    return np.array([remaining_budget, *reversed(allocations)]) - 1


def _choose_part_count(num_codes: int, distance: int) -> int:
    """Return the part count with the lowest estimated cost, assuming uniformly distributed codes."""

    def estimate_cost(num_parts: int) -> float:
        budgets = map(len, np.array_split(range(distance + 1), num_parts))
        num_probes = sum(
            _hamming_ball_size(BITS // num_parts, budget - 1) for budget in budgets
        )
        return num_probes * (_PROBE_COST + num_codes / 2 ** (BITS / num_parts))

    return min(range(1, distance + 2), key=estimate_cost)


@dataclass(frozen=True)
class _ProbePlanner:
    """Cost-based planner for index probes.

    Each part is split into short sections. ``shares[section][distance, value]`` is the fraction of
    codes whose bits in that section are at exactly that Hamming distance from the value.
    """

    parts: list[list[int]]
    shares: dict[tuple[int, ...], np.ndarray]
    count: int
    distance: int

    def _costs(self, codes: np.ndarray, part: list[int]) -> np.ndarray:
        """Estimate the probe and candidate cost per threshold, assuming independent sections."""
        radii = range(self.distance + 1)
        distance_pmf = np.eye(len(radii), 1)
        for section in batched(part, _HISTOGRAM_BITS):
            section_pmf = self.shares[section][:, _extract_bits(codes, section)]
            distance_pmf = np.array(
                [(distance_pmf[: r + 1] * section_pmf[r::-1]).sum(0) for r in radii]
            )
        probe_counts = np.array(
            [[_hamming_ball_size(len(part), radius)] for radius in radii], float
        )
        costs = _PROBE_COST * probe_counts + self.count * distance_pmf.cumsum(axis=0)
        return np.vstack([np.zeros(len(codes)), costs])

    def probes(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches of the bucket keys to probe for each code."""
        for batch in batches:
            codes = batch["code"].to_numpy()
            part_thresholds = allocate_thresholds(
                np.array([self._costs(codes, p) for p in self.parts])
            )
            for part_index, (part, thresholds) in enumerate(
                zip(self.parts, part_thresholds)
            ):
                for radius in set(thresholds.tolist()) - {-1}:
                    yield from _generate_probe_batches(
                        codes[thresholds == radius], part_index, part, radius
                    )


def _fit_probe_planner(
    codes: Materialized, distance: int, num_parts: int
) -> _ProbePlanner:
    """Fit the bit grouping and section histograms on all codes."""

    def count_cooccurrences(code_batch: np.ndarray) -> np.ndarray:
        bits = (code_batch[:, None] >> np.arange(BITS) & 1).astype(float)
        return bits.T @ bits

    parts = group_correlated_bits(
        _aggregate_counts(codes.frame, count_cooccurrences) / codes.rows, num_parts
    )
    sections = [section for part in parts for section in batched(part, _HISTOGRAM_BITS)]
    values = np.arange(1 << _HISTOGRAM_BITS)

    def compute_histograms(code_batch: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.bincount(_extract_bits(code_batch, s), minlength=len(values))
                for s in sections
            ]
        )

    section_pmfs = {}
    for section, frequencies in zip(
        sections, _aggregate_counts(codes.frame, compute_histograms) / codes.rows
    ):
        masks_by_distance = (
            _build_flip_masks(range(len(section)), [radius])
            for radius in range(distance + 1)
        )
        section_pmfs[section] = np.array(
            [frequencies[values ^ masks[:, None]].sum(0) for masks in masks_by_distance]
        )
    return _ProbePlanner(parts, section_pmfs, codes.rows, distance)


def _generate_probe_batches(
    codes: np.ndarray, part_index: int, part: list[int], radius: int
) -> Iterator[pa.RecordBatch]:
    flip_masks = _build_flip_masks(part, range(radius + 1))
    part_mask = _build_flip_masks(part, [len(part)])
    for code_batch in np.array_split(
        codes, math.ceil(len(codes) * len(flip_masks) / _PROBES_PER_BATCH)
    ):
        keys = ((code_batch & part_mask)[:, None] ^ flip_masks).ravel()
        columns = [
            keys,
            np.full(len(keys), part_index, np.int32),
            code_batch.repeat(len(flip_masks)),
        ]
        yield pa.record_batch(columns, names=[*_BUCKET_COLUMNS, "source"])


def _find_links_meet_in_middle(codes: DataFrame, distance: int) -> DataFrame:
    """Link codes by joining on midpoints within half the distance, without pairwise comparisons.

    Codes that share a midpoint are linked to the smallest code within ``distance // 2`` bits of it,
    so the work per code does not depend on the density of the codes.
    """

    def expand_hamming_ball(radius: int) -> DataFrame:
        flip_mask = explode(
            lit(_build_flip_masks(range(BITS), range(radius + 1)))
        ).alias("flip")
        return codes.select("code", flip_mask).selectExpr(
            "code AS source", "code ^ flip AS point"
        )

    midpoint_targets = (
        expand_hamming_ball(distance // 2)
        .groupBy("point")
        .agg(F.min("source").alias("target"))
    )
    links = expand_hamming_ball(distance - distance // 2).join(
        midpoint_targets, "point"
    )
    return links.filter("source != target").select("source", "target")


def find_hamming_links(
    codes: Materialized,
    distance: int,
    num_parts: int | None = None,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return ``(source, target)`` links between distinct ``code`` values within ``distance`` bits.

    Every such pair is connected directly or transitively. ``num_parts`` is derived from the number
    of codes by default. Buckets with more than ``bucket_limit`` codes skip pairwise comparison:
    their codes and the codes that probe them use a meet-in-the-middle join, which is also exact.
    """
    if not 0 <= distance < BITS:
        raise ValueError(f"the distance must be from 0 to {BITS - 1} bits")
    if not codes.rows or not distance:
        return codes.frame.selectExpr("code AS source", "code AS target").filter(
            lit(False)
        )

    planner = _fit_probe_planner(
        codes, distance, num_parts or _choose_part_count(codes.rows, distance)
    )
    part_masks = np.concatenate(
        [_build_flip_masks(part, [len(part)]) for part in planner.parts]
    )
    index = codes.frame.select(
        "code", posexplode(lit(part_masks)).alias("part", "mask")
    )
    index = index.selectExpr("code & mask AS key", "part", "code AS target")
    probe_schema = "key bigint, part int, source bigint"
    probes = codes.frame.select("code").mapInArrow(planner.probes, probe_schema)

    def find_pairwise_links(buckets: DataFrame) -> DataFrame:
        is_link = f"target < source AND bit_count(source ^ target) <= {distance}"
        return (
            probes.join(buckets, _BUCKET_COLUMNS)
            .filter(is_link)
            .select("source", "target")
        )

    hot_buckets = materialize_with_cleanup(
        index.groupBy(*_BUCKET_COLUMNS).count().filter(col("count") > bucket_limit)
    )
    if not hot_buckets.rows:
        hot_buckets.release()
        return find_pairwise_links(index)
    hot_bucket_rows = probes.union(index).join(
        hot_buckets.lookup, _BUCKET_COLUMNS, "left_semi"
    )
    hot_bucket_links = _find_links_meet_in_middle(
        hot_bucket_rows.selectExpr("source AS code").distinct(), distance
    )
    return find_pairwise_links(
        index.join(hot_buckets.lookup, _BUCKET_COLUMNS, "left_anti")
    ).union(hot_bucket_links)
