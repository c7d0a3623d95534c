"""Tests for bin packing against a linear-search reference, and for shard round trips."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.packing import (
    best_fit_decreasing,
    read_packed_shards,
    write_packed_shards,
)
from shoptrail.llm.vocabulary import Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    load_reference_tokenizer,
    frame,
    generate_text,
    get_tokenizer_path,
)

LENGTH, SHARD_TOKENS, END = 128, 10_000, 50256
ROWS = [*((n, generate_text(n, n % 90)) for n in range(300)), *EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.load(spark, get_tokenizer_path("byte_bpe_50k.tiktoken"))


@settings(deadline=None, database=None)
@given(
    st.integers(1, 33).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_best_fit_decreasing_matches_linear_search(case):
    capacity, sizes = case
    free_space = []
    for size in sorted(sizes, reverse=True):
        candidates = [space for space in free_space if space >= size]
        free_space.append(
            (
                free_space.pop(free_space.index(min(candidates)))
                if candidates
                else capacity
            )
            - size
        )
    bins = best_fit_decreasing(sizes, capacity)
    assert sorted(sum(bins, [])) == list(range(len(sizes)))
    assert sorted(
        capacity - sum(sizes[item] for item in items) for items in bins
    ) == sorted(free_space)


def test_shard_round_trip_preserves_all_tokens(spark, vocabulary, place):
    docs = frame(spark, ROWS, ["ids", "place", "shard", "a.b"])
    manifest = write_packed_shards(
        docs, vocabulary, place("a b"), LENGTH, SHARD_TOKENS
    ).collect()

    actual = Counter()
    for row in read_packed_shards(spark, place("a b")).toArrow().to_pylist():
        ids, positions, bounds = (
            row["input_ids"],
            row["position_ids"],
            row["cu_seqlens"],
        )
        assert ids[bounds[-1] :] == [END] * (LENGTH - bounds[-1])
        segments = zip(
            pairwise(bounds), row["doc_ids"], row["doc_offsets"], strict=True
        )
        for (start, stop), doc_id, offset in segments:
            assert positions[start:stop] == list(range(stop - start))
            actual[doc_id, offset, *ids[start:stop]] += 1

    reference_tokenizer = load_reference_tokenizer()
    expected = Counter()
    for doc_id, text, *_ in ROWS:
        ids = [
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            END,
        ]
        expected.update(
            (doc_id, i, *ids[i : i + LENGTH]) for i in range(0, len(ids), LENGTH)
        )
    assert actual == expected
    assert max(shard.tokens for shard in manifest) <= SHARD_TOKENS
    assert sum(shard.segments for shard in manifest) == expected.total()
    assert sum(shard.padding for shard in manifest) < 0.02 * sum(
        s.tokens for s in manifest
    )


def test_duplicate_rows_are_spread_across_shards_deterministically(
    spark, vocabulary, tmp_path
):
    docs = frame(spark, [(1, generate_text(1, 20))] * 400)
    runs = []
    for output_dir in (tmp_path / "first", tmp_path / "second"):
        manifest = write_packed_shards(
            docs, vocabulary, str(output_dir), LENGTH
        ).collect()
        assert max(shard.segments for shard in manifest) < 100
        runs.append({file.name: file.read_bytes() for file in output_dir.glob("*.npz")})
    assert runs[0] == runs[1]
    with np.load(output_dir / f"{manifest[0].shard}.npz") as arrays:
        assert arrays["input_ids"].shape == (manifest[0].sequences, LENGTH)
        assert arrays["input_ids"].dtype == np.uint16


def test_long_whitespace_run_round_trips_without_shuffle(spark, vocabulary, place):
    text = f"before{' ' * 1_100_000}after"
    write_packed_shards(
        frame(spark, [(1, text)]), vocabulary, place("shards"), shuffle=False
    )
    rows = (
        read_packed_shards(spark, place("shards"))
        .orderBy("doc_offsets")
        .toArrow()
        .to_pylist()
    )
    ids = [token for row in rows for token in row["input_ids"][: row["cu_seqlens"][-1]]]
    assert load_reference_tokenizer().decode(ids[:-1]) == text


def test_empty_corpus_writes_no_shards_and_existing_output_is_rejected(
    spark, vocabulary, place
):
    with pytest.raises(FileNotFoundError):
        read_packed_shards(spark, place("shards"))
    assert (
        write_packed_shards(frame(spark, []), vocabulary, place("shards")).collect()
        == []
    )
    assert read_packed_shards(spark, place("shards")).collect() == []
    with pytest.raises(FileExistsError):
        write_packed_shards(frame(spark, []), vocabulary, place("shards"))
