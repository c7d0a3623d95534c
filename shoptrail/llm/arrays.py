"""NumPy and Arrow utilities shared by the operators' executor-side code."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

_HASH_MULTIPLIER = 0xD6E8FEB86659FD93
# Sized so that the arrays derived from one slice fit in the CPU cache.
_SLICE_BYTES = 512 << 10


def hash_multiplier(index: int) -> np.uint64:
    """Return a distinct odd 64-bit multiplier for each ``index``."""
    return np.uint64(pow(_HASH_MULTIPLIER, 2 * index + 1, 1 << 64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective avalanche mixer to unsigned 64-bit values."""
    values = (values ^ (values >> 32)) * np.uint64(_HASH_MULTIPLIER)
    return values ^ (values >> 29)


def _sliding_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered span at each step."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:], span)
        span += step
    return values


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    return _sliding_reduce(
        values, width, lambda left, right, _: np.minimum(left, right)
    )


def sliding_hash(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` values."""
    values_u64 = values.astype(np.uint64, copy=False)
    return mix64(
        _sliding_reduce(
            values_u64,
            width,
            lambda left, right, span: left * hash_multiplier(span) + right,
        )
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and rows that differ from the previous row in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return changed


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    run_starts = np.flatnonzero(is_run_start(*columns))
    return run_starts, np.diff(run_starts, append=len(columns[0]))


def concat_ranges(sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(size)`` for each size in ``sizes``."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of ``texts``, which must have no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch at text boundaries into slices small enough to expand in memory."""
    slice_starts, _ = find_runs(flatten_to_bytes(texts)[1][:-1] // _SLICE_BYTES)
    return (slice(*bounds) for bounds in pairwise([*slice_starts.tolist(), len(texts)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], text_col: str
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying :func:`iter_text_slices` to its ``text_col`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch[text_col])
    )


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. They must be numeric and have no nulls."""
    return [batch[name].to_numpy() for name in names]
