"""Tests for vectorized word tokenization and sliding-window functions against plain Python."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.arrays import sliding_hash, sliding_min
from shoptrail.llm.texts import WordTokens
from tests.llm.corpora import split_words


def decode_batch_words(batch):
    words = [
        batch.data[start:end].tobytes().decode()
        for start, end in zip(batch.starts, batch.ends)
    ]
    return [words[start:end] for start, end in zip(batch.bounds, batch.bounds[1:])]


@settings(deadline=None, database=None)
@given(st.lists(st.text("aaaaaaab é\t\n\r\x0b\x00 ", max_size=60), max_size=6))
def test_words_respect_text_boundaries_and_hash_without_collisions(texts):
    batch = WordTokens.of(pa.array(["skipped", *texts], pa.string())[1:])
    assert decode_batch_words(batch) == [split_words(text) for text in texts]
    all_words = sum(decode_batch_words(batch), [])
    hashes = batch.codes().tolist()
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


def test_folding_lowercases_and_strips_punctuation():
    batch = WordTokens.folded(pa.array(["“ÉTÉ”, v2.0—x «y»", "", "漢字。z"]))
    assert decode_batch_words(batch) == [
        ["été", "v2", "0", "x", "y"],
        [],
        ["漢字", "z"],
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 23))
def test_sliding_min_and_hash_match_explicit_windows(values, width):
    windows = [tuple(values[i : i + width]) for i in range(len(values) - width + 1)]
    assert sliding_min(np.array(values), width).tolist() == [
        min(window) for window in windows
    ]
    hashes = sliding_hash(np.array(values), width).tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )
