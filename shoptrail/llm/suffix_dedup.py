"""Byte-level exact substring deduplication using suffix arrays, removing all occurrences.

Suffixes are sorted by bucket-pointer refinement (Schürmann and Stoye, "An incomplex algorithm for
fast suffix array construction", 2007). No corpus-wide suffix array is built: :mod:`.repeats`
shards the text so that equal substrings are co-located, and each shard gets its own array.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.llm.arrays import (
    is_run_start,
    concat_ranges,
    flatten_to_bytes,
    columns_to_numpy,
    find_runs,
)
from shoptrail.llm.repeats import (
    AnchorConfig,
    SharedPassages,
    remove_spans,
    with_removed_spans,
)
from shoptrail.llm.texts import ByteTokens

MIN_BYTES = 400
SHARD_BYTES = 2 << 20

_PREFIX_BYTES = 8
_SUFFIXES_PER_STEP = 1 << 14
_BYTES_PER_COMPARISON = 1 << 20


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of ``data``, sorted by at least the first ``depth`` bytes.

    Suffixes are first bucketed by their leading eight bytes, and each has a pointer to its bucket.
    Suffixes in a bucket share a prefix up to some offset, so they are sorted by the pointers of the
    suffixes at that offset. Pointers are updated in place, which helps refine later buckets.
    """
    padded = np.concatenate([data, np.zeros(_PREFIX_BYTES, np.uint8)])
    prefixes = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)
    suffix_array = np.arange(len(data))
    pointers = np.zeros(len(data) + depth, np.int64)

    def refine_buckets(indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sort whole buckets by ``keys`` and return the indices that still share a bucket."""
        sort_order = np.argsort(keys)
        suffix_array[indices] = suffixes = suffix_array[indices][sort_order]
        is_bucket_start = is_run_start(keys[sort_order])
        pointers[suffixes] = np.maximum.accumulate(indices * is_bucket_start) + 1
        return indices[~(is_bucket_start & np.roll(is_bucket_start, -1))]

    tied_indices = refine_buckets(np.arange(len(data)), prefixes)
    chunks = np.split(
        tied_indices,
        find_runs(pointers[suffix_array[tied_indices]] // _SUFFIXES_PER_STEP)[0][1:],
    )
    offset = _PREFIX_BYTES
    while offset < depth:
        chunks = [
            refine_buckets(
                indices,
                pointers[suffix_array[indices]] << 32
                | pointers[suffix_array[indices] + offset],
            )
            for indices in chunks
            if len(indices)
        ]
        offset *= 2
    return suffix_array


def _is_new_prefix(data: np.ndarray, suffixes: np.ndarray, length: int) -> np.ndarray:
    """Flag each sorted suffix that differs from its predecessor in the first ``length`` bytes."""
    prefixes = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))
    is_new = np.ones(len(suffixes), bool)
    chunk_size = _BYTES_PER_COMPARISON // length + 1
    for i in range(0, len(suffixes), chunk_size):
        chunk = (
            prefixes[suffixes[i : i + chunk_size + 1]]
            .view(np.uint8)
            .reshape(-1, length)
        )
        is_new[i + 1 : i + chunk_size + 1] = (chunk[1:] != chunk[:-1]).any(axis=1)
    return is_new


def _find_repeated_runs(shard: pa.RecordBatch, length: int) -> dict[str, np.ndarray]:
    """Find runs of windows whose suffix array interval represents at least two occurrences."""
    data, offsets = flatten_to_bytes(shard["content"])
    sizes, copies = columns_to_numpy(shard, "size", "copies")
    weights = np.repeat(copies, sizes) * (
        concat_ranges(sizes) <= np.repeat(sizes - length, sizes)
    )
    suffixes = build_suffix_array(data, length)
    suffixes = suffixes[weights[suffixes] > 0]
    interval_ids = np.cumsum(_is_new_prefix(data, suffixes, length))
    repeat_offsets = np.sort(
        suffixes[np.bincount(interval_ids, weights[suffixes])[interval_ids] > 1]
    )

    passage_idx = offsets.searchsorted(repeat_offsets, "right") - 1
    run_starts, num_windows = find_runs(
        passage_idx, repeat_offsets - np.arange(len(repeat_offsets))
    )
    start = repeat_offsets[run_starts] - offsets[passage_idx[run_starts]]
    return {"passage": passage_idx[run_starts], "start": start, "windows": num_windows}


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap within a document, but never
    cross document boundaries. Adds ``kept_bytes`` (binary, since a span may split a character),
    ``removed_spans`` (maximal ``[start, stop)`` byte ranges), ``n_bytes`` and ``n_removed``.
    ``shard_bytes`` limits how much a task sorts at once, at about 100 bytes of memory per byte.

    Nothing is removed from null, empty or short texts, and long texts are not truncated. Ids do not
    affect the result and may be null or non-unique. Duplicate rows count as separate occurrences.
    Existing columns with the output names are overwritten. Empty input produces empty output.
    """
    config = AnchorConfig(
        ByteTokens, min_bytes, anchor=min(min_bytes, max(32, min_bytes // 4))
    )
    match_fn = partial(_find_repeated_runs, length=min_bytes)
    with SharedPassages.of(docs, config) as passages:
        docs_with_spans = with_removed_spans(
            docs, passages.search(match_fn, shard_bytes), config
        )
    deduplicated = remove_spans(ByteTokens)
    return docs_with_spans.withColumns(
        {
            "kept_bytes": deduplicated["kept"],
            "n_bytes": deduplicated["size"],
            "n_removed": deduplicated["removed"],
        }
    )
