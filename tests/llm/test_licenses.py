"""Tests for license scanning, using a brute-force containment search as the reference."""

import math
import random
import re

import pytest

from shoptrail.llm.license_templates import TEMPLATES
from shoptrail.llm.licenses import compute_band_count, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_same_rows,
    frame,
    generate_text,
    replace_words,
    split_words,
)


def shingles(text):
    words = re.findall(r"\w+", text.lower())
    return list(zip(words, words[1:], words[2:]))


def compute_containment_scores(text):
    doc_shingles, best_scores = shingles(text), {}
    for name, variants in TEMPLATES.items():
        for template in map(shingles, variants):
            template_set, window_size = set(template), math.ceil(1.25 * len(template))
            max_overlap = max(
                len(template_set.intersection(doc_shingles[i : i + window_size]))
                for i in range(len(doc_shingles) + 1)
            )
            best_scores[name] = max(
                best_scores.get(name, 0), max_overlap / len(template_set)
            )
    return {name: score for name, score in best_scores.items() if score >= 0.8}


def test_lsh_scan_matches_brute_force(spark):
    rng, rows = random.Random(4), []
    for doc_id, template in enumerate(sum(TEMPLATES.values(), ()) * 8):
        mutated_text = replace_words(
            template, *rng.choices(range(len(split_words(template))), k=doc_id % 4)
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, rng.randrange(70))} {mutated_text} {generate_text(0, 9)}",
            )
        )
    actual = {
        row.doc_id: {match.license: match.containment for match in row.license_matches}
        for row in scan_licenses(frame(spark, rows)).collect()
    }
    assert actual == {doc_id: compute_containment_scores(text) for doc_id, text in rows}
    assert (
        sum(0 < max(scores.values(), default=0) < 1 for scores in actual.values()) > 30
    )


def test_ranks_and_locates_matches_with_edge_case_rows(spark):
    long_text = generate_text("long", 70_000)
    rows = [
        (
            1,
            "Été: ALL RIGHTS RESERVED!\nLicensed under the Apache License, Version 2.0.",
        ),
        (2, f"{long_text} Licensed under CC BY-NC 4.0."),
        (3, "This ends in all rights"),
        (4, "reserved is how this begins"),
        *EDGE_CASE_ROWS,
    ]

    def make_match(name, start, stop):
        return {"license": name, "containment": 1.0, "start": start, "stop": stop}

    rights_reserved_match = make_match("LicenseRef-All-Rights-Reserved", 5, 24)
    expected = [
        (1, "Apache-2.0", [make_match("Apache-2.0", 45, 72), rights_reserved_match]),
        (
            2,
            "CC-BY-NC-4.0",
            [make_match("CC-BY-NC-4.0", len(long_text) + 16, len(long_text) + 28)],
        ),
        *((row[0], None, []) for row in rows[2:]),
    ]
    scanned_df = scan_licenses(
        frame(spark, rows, ["license", "license_matches", "a.b"])
    )
    assert_same_rows(scanned_df, ["doc_id", "license", "license_matches"], expected)
    assert scan_licenses(frame(spark, [])).collect() == []


@pytest.mark.parametrize("similarity", [0.2, 0.5, 0.9])
def test_band_count_is_minimal_for_false_negative_rate(similarity):
    bands = compute_band_count(similarity, 1e-6, rows=2)
    assert (1 - similarity**2) ** bands <= 1e-6 < (1 - similarity**2) ** (bands - 1)


def test_rejects_template_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(frame(spark, []), {"Brief": ["public domain"]})
