"""Tests for token counts against reference tokenizer libraries."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from shoptrail.llm import plans
from shoptrail.llm.token_counts import (
    ByteLevelTokenCounter,
    SentencePieceTokenCounter,
    count_tokens,
)
from shoptrail.llm.vocabulary import Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_same_rows,
    load_reference_tokenizer,
    frame,
    get_tokenizer_path,
)

SPACES = [" ", " " * 17, "▁", "\n", "\r", "\x1c", "\xa0"]
FRAGMENTS = [
    *SPACES,
    ");",
    "=",
    "aa",
    "the",
    "ing",
    "'ll",
    "<s>",
    "<0x41>",
    "é",
    "7",
    "😀",
]


@pytest.fixture(scope="module")
def model():
    return get_tokenizer_path(plans.COUNTING_MODEL)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=model)


@pytest.fixture(scope="module")
def counter(model):
    return SentencePieceTokenCounter(Path(model).read_bytes())


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=40).map("".join)
)
def test_sentencepiece_counts_match_reference_tokenizer(counter, library, text):
    assert counter.count(text) == len(library.encode(text))


def test_byte_level_counts_match_reference_tokenizer(spark):
    path = get_tokenizer_path(plans.PACKING_VOCABULARY)
    reference_tokenizer = load_reference_tokenizer()
    vocabulary = Vocabulary.load(spark, path)
    counter = ByteLevelTokenCounter(vocabulary.ranks, vocabulary.pattern)

    def get_expected_count(text):
        return len(reference_tokenizer.encode(text or "", add_special_tokens=False))

    @settings(deadline=None, database=None, max_examples=500)
    @given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
    def assert_counts_match(text):
        assert counter.count(text) == get_expected_count(text)

    assert_counts_match()
    counts_df = count_tokens(frame(spark, EDGE_CASE_ROWS), path)
    assert_same_rows(
        counts_df,
        ["n_tokens"],
        [(get_expected_count(row[1]),) for row in EDGE_CASE_ROWS],
    )


def test_counts_edge_case_rows_without_truncation(spark, model, library):
    rows = [(1, "ab" * 50_000), (2, " " * 1001), *EDGE_CASE_ROWS]
    counts_df = count_tokens(frame(spark, rows, ["n_tokens", "a.b"]), model)
    expected = [(row[0], len(library.encode(row[1] or ""))) for row in rows]
    assert_same_rows(counts_df, ["doc_id", "n_tokens"], expected)
    assert count_tokens(frame(spark, []), model).collect() == []


def test_plan_flags_documents_exceeding_context_length(spark, medium_shop, library):
    expected = []
    for row in pq.read_table(f"{medium_shop}/documents.parquet").to_pylist():
        num_tokens = len(library.encode(row["text"]))
        expected.append(
            (row["doc_id"], len(row["text"].encode()), num_tokens, num_tokens > 4096)
        )
    assert_same_rows(plans.token_counts(spark, medium_shop), ["*"], expected)
