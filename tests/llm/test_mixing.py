"""Tests for apportionment against a sequential reference, and for mixtures against their targets."""

from collections import Counter
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.mixing import (
    Mixture,
    MixConfig,
    allocate_capped_budget,
    apportion_sainte_lague,
)
from shoptrail.llm.plans import tiered_weights
from tests.llm.corpora import EDGE_CASE_ROWS, frame, generate_text, split_words

SOURCES = ["web"] * 12 + ["books"] * 5 + ["Zeitung", "é", "é", None, None]
ROWS = [
    *(
        (n, generate_text(n, 5 + n % 60), "en", SOURCES[n % len(SOURCES)])
        for n in range(1500)
    ),
    *(row for row in EDGE_CASE_ROWS if len(split_words(row[1])) < 100),
]
RECIPE = MixConfig(tiered_weights, block_tokens=16, shard_blocks=500)
MAX_SAMPLE_LENGTH = 180


@pytest.fixture(scope="module")
def mixture(spark):
    return Mixture(
        frame(spark, ROWS, ["size", "shard", "target", "lot", "a.b"]), RECIPE
    )


@pytest.fixture(scope="module")
def report(mixture):
    return mixture.report().collect()


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 15), min_size=1, max_size=7).filter(any), st.integers(0, 90)
)
def test_sainte_lague_picks_highest_quotient_and_breaks_ties_by_index(votes, seats):
    expected = [0] * len(votes)
    for _ in range(seats):
        quotients = [
            Fraction(vote, 2 * allocated + 1)
            for vote, allocated in zip(votes, expected)
        ]
        expected[quotients.index(max(quotients))] += 1
    assert apportion_sainte_lague(np.array(votes, float), seats).tolist() == expected


def test_redistributes_excess_budget_until_within_caps():
    targets = allocate_capped_budget(
        np.array([5.0, 2, 1, 1, 0]), np.array([10, 30, 500, 500, 9]), 90
    )
    assert targets.tolist() == [10, 30, 25, 25, 0]


def test_sampled_tokens_are_close_to_target_per_source(report):
    assert Counter((row.doc_id, row.size) for row in report) == Counter(
        (row[0], len(split_words(row[1]))) for row in ROWS
    )
    sizes = Counter()
    sampled_tokens = Counter()
    targets = {row.source: row.target for row in report}
    for row in report:
        assert max(row.taken, row.copies * row.size) <= 3 * row.size
        sizes[row.source] += row.size
        sampled_tokens[row.source] += row.taken
    assert {row.source: row.source_size for row in report} == sizes
    assert sum(targets.values()) == pytest.approx(sizes.total())
    assert [targets[name] / sizes[name] for name in ("", "Zeitung")] == [3, 3]
    target_ratios = [targets[name] / targets["books"] for name in ("web", "é", None)]
    assert target_ratios == pytest.approx([5, 2, 1])
    assert all(
        abs(sampled_tokens[source] - target) <= 16 for source, target in targets.items()
    )
    assert sum(row.taken != row.copies * row.size for row in report) <= 2 * len(targets)


def test_segments_fill_quotas_exactly_with_long_document(spark):
    docs = frame(
        spark,
        [*ROWS[:300], (9006, generate_text("long", 70_000), "en", "books")],
        ["start"],
    )
    mixture = Mixture(docs, replace(RECIPE, weights={"books": 9, "web": 2}))
    token_counts = Counter()
    for row in mixture.segments().collect():
        assert 0 <= row.start < row.stop <= len(split_words(row.text))
        token_counts[row.shard, row.source] += row.stop - row.start
    assert token_counts == {
        (row.shard, row.source): 16 * row.quota for row in mixture.quotas.collect()
    }


def test_shards_are_filled_according_to_quotas(mixture, report):
    quotas = {(row.shard, row.source): row.quota for row in mixture.quotas.collect()}
    block_counts = Counter()
    token_counts = Counter()
    sampled_rows = mixture.documents().collect()
    for (shard, _), quota in quotas.items():
        block_counts[shard] += quota
    assert len(block_counts) > 3
    assert {block_counts[shard] for shard in range(len(block_counts) - 1)} == {
        RECIPE.shard_blocks
    }

    for row in sampled_rows:
        token_counts[row.shard, row.source] += len(split_words(row.text))
    assert token_counts.keys() <= quotas.keys()
    assert all(
        abs(token_counts[key] - 16 * quota) <= MAX_SAMPLE_LENGTH
        for key, quota in quotas.items()
    )
    expected_copies = Counter(row.doc_id for row in report for _ in range(row.copies))
    assert Counter(row.doc_id for row in sampled_rows) == expected_copies


@pytest.mark.parametrize("seed", [0, 1])
def test_sampling_depends_on_seed_not_row_order_or_partitioning(spark, report, seed):
    resampled = Mixture(
        frame(spark, ROWS[::-1]).repartition(5), replace(RECIPE, seed=seed)
    )
    assert (Counter(resampled.report().collect()) == Counter(report)) == (
        seed == RECIPE.seed
    )


def test_explicit_weights_exclude_unlisted_sources_and_keep_long_documents_intact(
    spark,
):
    mixture = Mixture(
        frame(spark, EDGE_CASE_ROWS), MixConfig({"books": 1}, budget=5, max_epochs=2)
    )
    length_counts = Counter(
        len(split_words(row.text)) for row in mixture.documents().collect()
    )
    assert length_counts == {70_000: 2, 1: 2}
