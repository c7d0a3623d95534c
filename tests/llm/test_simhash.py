"""Tests for SimHash fingerprints and near-duplicate groups against an all-pairs comparison."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from shoptrail.llm.hamming import (
    allocate_thresholds,
    group_correlated_bits,
    find_hamming_links,
)
from shoptrail.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from shoptrail.sources.workspace import Materialized
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_same_rows,
    frame,
    generate_text,
    replace_words,
)

ROWS = [
    *((n, replace_words(generate_text(n % 3, 900), n, 3 * n)) for n in range(1, 60)),
    (70, generate_text(0, 900).upper().replace("É", "é").replace("Ü", "ü")),
    (71, "two words"),
    (72, "a tie of four"),
    *EDGE_CASE_ROWS,
]


def compute_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_pairs_within_distance(codes, max_distance):
    return {
        (a, b)
        for a in codes
        for b in codes
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    }


def find_connected_components(codes, edges):
    components = {code: frozenset([code]) for code in codes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


@pytest.fixture(scope="module")
def expected():
    codes = [compute_simhash(row[1]) for row in ROWS]
    components = find_connected_components(codes, find_pairs_within_distance(codes, 2))
    id_code_pairs = [
        (row[0], code) for row, code in zip(ROWS, codes) if row[0] is not None
    ]
    return [
        (
            row[0],
            f"{code:016x}",
            min(doc_id for doc_id, other in id_code_pairs if other in components[code]),
        )
        for row, code in zip(ROWS, codes)
    ]


def test_group_id_is_min_doc_id_in_connected_component(spark, expected):
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    groups_df = find_near_duplicate_groups(
        frame(spark, ROWS, ["code", "root", "fingerprint"])
    )
    assert_same_rows(groups_df, ["*"], expected)


def test_deduplication_keeps_one_row_per_group(spark, expected):
    docs = frame(spark, ROWS, ["code", "place", "text_id", "a.b"])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df,
        ["doc_id"],
        [row[:1] for row in set(expected) if row[0] == row[2]],
    )


def test_empty_corpus_has_no_groups(spark):
    assert find_near_duplicate_groups(frame(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("distance", "parts", "bucket_limit"),
    [(2, None, 10**6), (3, 2, 10**6), (2, 3, 9), (3, 4, 90)],
)
def test_hamming_links_connect_all_neighbors_in_skewed_data(
    spark, distance, parts, bucket_limit
):
    rng, codes = random.Random(1), set()
    for center in [0] * 30 + [rng.getrandbits(64) for _ in range(30)]:
        for _ in range(8):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 4))
            )
            codes.add((center ^ flip_mask) - 2**63)
    with Materialized(
        spark.createDataFrame(pa.table({"code": list(codes)})).coalesce(2)
    ) as materialized:
        links = set(
            map(
                tuple,
                find_hamming_links(
                    materialized, distance, parts, bucket_limit
                ).collect(),
            )
        )
    pairs = find_pairs_within_distance(codes, distance)
    assert links <= pairs
    assert find_connected_components(codes, links) == find_connected_components(
        codes, pairs
    )
    if bucket_limit > len(codes):
        assert links == {(a, b) for a, b in pairs if a > b}


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(2).exponential(size=(3, 5, 50)).cumsum(axis=1)
    allocated = allocate_thresholds(costs) + 1
    feasible_allocations = [
        units for units in product(range(5), repeat=3) if sum(units) == 4
    ]
    for code in range(50):
        optimal = min(
            feasible_allocations, key=lambda units: costs[range(3), units, code].sum()
        )
        assert tuple(allocated[:, code]) == optimal


def test_correlated_bits_are_grouped_together():
    bits = np.random.default_rng(3).integers(2, size=(2000, 64))
    bits[:, [7, 30, 63]] = bits[:, [1]]
    parts = group_correlated_bits(bits.T @ bits / len(bits), 3)
    assert sorted(sum(parts, [])) == list(range(64))
    assert any({1, 7, 30, 63} <= set(part) for part in parts)
