"""NumPy kernels that run inside Spark tasks, each on a bounded amount of data."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module with the task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COOCCURRENCE_SCHEMA = "item bigint, other_item bigint, together bigint"
STAR_SCHEMA = "high bigint, low bigint"
TILE_SCHEMA = (
    "tile bigint, voters array<bigint>, candidates array<bigint>, points binary"
)
CONVERSION_PROBABILITY_SCHEMA = (
    "state bigint, conversion double, conversion_without double"
)

_CHUNK_BYTES = 32 << 20
# Multiplying a chunk allocates several times its size in temporary arrays.
_FACTOR_BYTES = 2 << 20
_CELLS_PER_BATCH = 1 << 16
# Number of values summed per step, sized to fit in the CPU cache.
_VOTES_PER_STEP = 1 << 17
# Sorting one value takes about as long as scanning this many counters.
_SORT_COST_FACTOR = 16

# One item's non-zero cells, as the columns of ``COOCCURRENCE_SCHEMA``.
_MatrixRow = tuple[np.ndarray, np.ndarray, np.ndarray]


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches into chunks of about ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _rechunk_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split oversized batches at row boundaries, then apply :func:`_coalesce_batches`."""

    def split_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        if batch.nbytes <= target_bytes or len(batch) < 2:
            return [batch]
        return split_batch(batch[: len(batch) // 2]) + split_batch(
            batch[len(batch) // 2 :]
        )

    return _coalesce_batches(
        (chunk for batch in batches for chunk in split_batch(batch)), target_bytes
    )


def _concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, end)`` into one array."""
    sizes = ends - starts
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def _count_codes(codes: np.ndarray, cardinality: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct codes and their counts. Sorting is faster only for small inputs."""
    if len(codes) * _SORT_COST_FACTOR < cardinality:
        return np.unique(codes, return_counts=True)
    counts = np.bincount(codes)
    unique_codes = np.flatnonzero(counts)
    return unique_codes, counts[unique_codes]


def _count_cooccurrences(chunk: pa.RecordBatch) -> Iterator[_MatrixRow]:
    """Count each left item's co-occurrences with the right items that have a higher ID."""
    left, right = chunk.columns
    right_items, codes = np.unique(right.flatten().to_numpy(), return_inverse=True)
    width = len(right_items)
    right_cells = np.sort(right.value_parent_indices().to_numpy() * width + codes)
    right_codes = right_cells % width

    left_items = left.flatten().to_numpy()
    row_starts = left.value_parent_indices().to_numpy() * width
    starts = right_cells.searchsorted(
        row_starts + right_items.searchsorted(left_items, "right")
    )
    ends = right_cells.searchsorted(row_starts + width)

    item_order = np.argsort(left_items)
    items, first_indices = np.unique(left_items[item_order], return_index=True)
    for item, indices in zip(items, np.split(item_order, first_indices[1:])):
        unique_codes, counts = _count_codes(
            right_codes[_concat_ranges(starts[indices], ends[indices])], width
        )
        yield np.full_like(unique_codes, item), right_items[unique_codes], counts


def _to_cell_batches(rows: Iterable[_MatrixRow]) -> Iterator[pa.RecordBatch]:
    """Concatenate matrix rows into record batches of about ``_CELLS_PER_BATCH`` cells."""

    def build_batch(buffer: list[_MatrixRow]) -> pa.RecordBatch:
        columns = list(map(np.concatenate, zip(*buffer)))
        return pa.record_batch(columns, names=["item", "other_item", "together"])

    buffer, buffered_cells = [], 0
    for row in rows:
        buffer.append(row)
        buffered_cells += len(row[0])
        if buffered_cells >= _CELLS_PER_BATCH:
            yield build_batch(buffer)
            buffer, buffered_cells = [], 0
    if buffer:
        yield build_batch(buffer)


def upper_product_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero cells above the diagonal of ``transpose(L) @ R``, chunk by chunk.

    Each input row is one row of the sparse binary matrices L and R, given as two lists of column
    indices. Memory is bounded by the chunk size, and the partial results sum to the full product.
    """
    for chunk in _rechunk_batches(batches, _FACTOR_BYTES):
        yield from _to_cell_batches(_count_cooccurrences(chunk))


def _contract_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = np.stack([column.to_numpy() for column in chunk.columns])
    nodes, edges = np.unique(endpoints, return_inverse=True)
    edges = edges.reshape(endpoints.shape)
    root = np.arange(len(nodes))
    while (root[edges[0]] != root[edges[1]]).any():
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    is_leaf = nodes != nodes[root]
    return pa.record_batch({"high": nodes[is_leaf], "low": nodes[root][is_leaf]})


def contract_to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each chunk's edges with links from each node to the smallest in its local component.

    This preserves connected components while reducing edge count and path lengths.
    """
    return map(_contract_chunk, _coalesce_batches(batches, _CHUNK_BYTES))


def as_tile(cells: pa.Table) -> pa.Table:
    """Pack a block of sparse matrix columns (``voter``, ``item``, ``points``) into a single row.

    The row holds the sorted ``voters`` and ``candidates``, and their dense ``points`` matrix.
    """
    voters, rows = np.unique(cells["voter"].to_numpy(), return_inverse=True)
    candidates, columns = np.unique(cells["item"].to_numpy(), return_inverse=True)
    points = np.zeros((len(voters), len(candidates)), np.int64)
    points[rows, columns] = cells["points"].to_numpy()
    tile = {
        "voters": [voters],
        "candidates": [candidates],
        "points": [points.tobytes()],
    }
    return pa.table({"tile": cells["tile"][:1], **tile})


def _sum_rows_by_group(
    matrix: np.ndarray, row_indices: np.ndarray, group_sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of group indices with the sum of each group's ``matrix`` rows.

    ``row_indices`` is ordered by group, and ``group_sizes`` gives the number of rows per group.
    """
    starts = np.cumsum(group_sizes) - group_sizes
    size_order = np.argsort(group_sizes)
    unique_sizes, first_indices = np.unique(group_sizes[size_order], return_index=True)
    for size, same_size_groups in zip(
        unique_sizes, np.split(size_order, first_indices[1:])
    ):
        step = _VOTES_PER_STEP // (max(size, 1) * matrix.shape[1]) + 1
        for offset in range(0, len(same_size_groups), step):
            groups = same_size_groups[offset : offset + step]
            yield groups, matrix[
                row_indices[starts[groups] + np.arange(size)[:, None]]
            ].sum(axis=0)


def _top_k_positive(scores: np.ndarray, places: int) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of each row's top ``places`` positive scores, breaking ties by column."""
    k = min(places, scores.shape[1])
    thresholds = np.partition(scores, -k)[:, [-k]].clip(min=1)
    rows, columns = np.divmod(np.flatnonzero(scores >= thresholds), scores.shape[1])
    rank_order = np.lexsort((-scores[rows, columns], rows))
    top_indices = rank_order[np.arange(len(rows)) - rows.searchsorted(rows) < places]
    return rows[top_indices], columns[top_indices]


def best_in_tiles(
    batches: Iterable[pa.RecordBatch], places: int, for_all: int
) -> Iterator[pa.RecordBatch]:
    """Yield each tile's top ``places`` candidates for every ``visitor`` in its ``crowd`` column.

    Scores are summed over the matrix rows of the visitor's ``items``. ``for_all`` is the voter ID
    of a baseline row, which every tile must contain and which is added to every visitor's scores.
    """
    for row in (row for batch in batches for row in batch.to_struct_array()):
        voters, candidates = (
            row[name].values.to_numpy() for name in ("voters", "candidates")
        )
        points = np.frombuffer(row["points"].as_buffer(), np.int64).reshape(
            len(voters), -1
        )
        visitors, visitor_items = map(row["crowd"].values.field, ("visitor", "items"))
        item_ids = visitor_items.flatten().to_numpy()
        voter_indices = voters.searchsorted(item_ids).clip(max=len(voters) - 1)
        is_match = voters[voter_indices] == item_ids
        parent_indices = visitor_items.value_parent_indices().to_numpy()
        group_sizes = np.bincount(parent_indices[is_match], minlength=len(visitors))

        top_candidates = []
        baseline_scores = points[voters.searchsorted(for_all)]
        for visitor_indices, scores in _sum_rows_by_group(
            points, voter_indices[is_match], group_sizes
        ):
            scores += baseline_scores
            rows, columns = _top_k_positive(scores, places)
            top_candidates.append(
                (visitor_indices[rows], candidates[columns], scores[rows, columns])
            )
        visitor_indices, items, top_scores = map(np.concatenate, zip(*top_candidates))
        yield pa.record_batch(
            {
                "visitor": visitors.take(visitor_indices),
                "item": items,
                "points": top_scores,
            }
        )


def absorption_chances(chain: pa.Table) -> pa.Table:
    """Compute a Markov chain's conversion probability, overall and with each state removed.

    The chain starts at its lowest state. ``steps`` counts transitions from ``from_state`` to
    ``state``, which is null for a conversion. A path that enters a state and never leaves it does
    not convert. A single inversion gives the fundamental matrix (expected visits between states),
    which yields the share of conversions that pass through each state.
    """
    states = np.union1d(chain["from_state"], chain["state"].drop_null())
    target_indices = states.searchsorted(chain["state"].fill_null(states[-1] + 1))
    transitions = np.zeros((len(states), len(states) + 1))
    transitions[states.searchsorted(chain["from_state"]), target_indices] = chain[
        "steps"
    ]
    transitions /= np.maximum(transitions.sum(axis=0)[:-1], transitions.sum(axis=1))[
        :, None
    ]

    expected_visits = np.linalg.inv(np.eye(len(states)) - transitions[:, :-1])
    conversion = expected_visits @ transitions[:, -1]
    conversion_without = (
        conversion[0] - expected_visits[0] / expected_visits.diagonal() * conversion
    ).clip(0, conversion[0])
    overall_conversion = np.full(len(states), conversion[0])
    return pa.table(
        {
            "state": states,
            "conversion": overall_conversion,
            "conversion_without": conversion_without,
        }
    )
