"""Tests that the NumPy kernels use bounded memory regardless of a task's input size."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.operators import kernels

MB = 1 << 20


def generate_baskets(count, size):
    """Generate baskets of ``size`` random items, with item n drawn from [10n, 10n + 10)."""
    items = (
        np.random.default_rng(1).integers(10, size=(count, size)) + np.arange(size) * 10
    )
    return pa.ListArray.from_arrays(np.arange(count + 1) * size, items.ravel())


@pytest.mark.parametrize(
    "width", [2, 300], ids=["fewer candidates than places", "many ties"]
)
def test_batch_scoring_matches_per_visitor_scoring(width):
    rng = np.random.default_rng(2)
    weights = rng.integers(-2, 3, size=(21, width))
    visitor_items = [rng.permutation(25)[:size] for size in rng.integers(5, size=2000)]
    visitors = [
        {"visitor": str(n), "items": items} for n, items in enumerate(visitor_items)
    ]
    tile = {
        "voters": np.arange(-1, 20),
        "candidates": np.arange(width),
        "points": weights.tobytes(),
    }
    input_batch = pa.RecordBatch.from_pylist([{"crowd": visitors, **tile}])

    expected = []
    for n, items in enumerate(visitor_items):
        scores = weights[0] + weights[items[items < 20] + 1].sum(axis=0)
        top_items = np.argsort(-scores, kind="stable")[:3]
        expected += [
            (str(n), item, scores[item]) for item in top_items if scores[item] > 0
        ]
    scored_batches = kernels.best_in_tiles([input_batch], places=3, for_all=-1)
    actual = [
        tuple(row.values()) for batch in scored_batches for row in batch.to_pylist()
    ]
    assert sorted(actual) == sorted(expected)


def test_cooccurrence_product_counts_all_pairs_with_bounded_memory():
    baskets = generate_baskets(200_000, 5)
    pair_counts = np.zeros((50, 50))
    tracemalloc.start()
    try:
        for batch in kernels.upper_product_cells(
            [pa.record_batch({"a": baskets, "b": baskets})]
        ):
            item, other_item, count = (column.to_numpy() for column in batch.columns)
            np.add.at(pair_counts, (item, other_item), count)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    incidence_matrix = np.zeros((len(baskets), 50), np.float32)
    incidence_matrix[baskets.value_parent_indices(), baskets.flatten()] = 1
    assert (pair_counts == np.triu(incidence_matrix.T @ incidence_matrix, 1)).all()
    assert peak_bytes <= 32 * MB


def test_large_basket_pairs_are_emitted_in_small_batches():
    basket = generate_baskets(1, 2000)
    batches = list(
        kernels.upper_product_cells([pa.record_batch({"a": basket, "b": basket})])
    )
    assert sum(map(len, batches)) == 2000 * 1999 // 2
    assert max(batch.nbytes for batch in batches) <= 2 * MB
