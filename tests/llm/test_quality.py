"""Tests for quality metrics against plain Python, and for filtering on corrupted and labeled data."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from shoptrail.llm import plans
from shoptrail.llm.quality import (
    jensen_shannon_distance,
    evaluate_quality,
    build_language_references,
)
from tests.llm.corpora import (
    FUNCTION_WORDS,
    EDGE_CASE_ROWS,
    assert_same_rows,
    frame,
    generate_text,
    split_words,
)

# Synthetic test data with deliberately corrupted text.
LOW_QUALITY_ROWS = [
    (201, "$$$ ".join(split_words(generate_text(201, 200)))),
    (202, generate_text(202, 200).upper()),
    (
        203,
        " ".join(
            word
            for word in split_words(generate_text(203, 400))
            if word not in FUNCTION_WORDS
        ),
    ),
    (204, " | ".join(split_words(generate_text(204, 300))), None),
]
FIVE_WORD_PHRASE = "one two three four five"
BOUNDARY_ROWS = [
    (301, generate_text(301, 9)),
    (302, generate_text(302, 10)),
    (303, f"{FIVE_WORD_PHRASE} {generate_text(303, 40)} {FIVE_WORD_PHRASE}"),
    (304, f"{FIVE_WORD_PHRASE} {generate_text(304, 39)} {FIVE_WORD_PHRASE}"),
    (305, f"a\n\n \na\na \n \n{generate_text(305, 30)} <b>\na"),
    (306, "x x x x x x"),
    (307, "1 2 3 4 5 6 7 8 9 10 11 12"),
    (308, "one\x85word\xa0with\x1cother\u2003blanks\n\xa0\n\xa0"),
]
ROWS = [
    *((n, generate_text(n, 40 + 9 * n)) for n in range(40)),
    *LOW_QUALITY_ROWS,
    *BOUNDARY_ROWS,
    *EDGE_CASE_ROWS,
]


def compute_base_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    counts = (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return (
        doc_id,
        *counts,
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


@pytest.fixture(scope="module")
def judged(spark):
    return evaluate_quality(
        frame(spark, ROWS, ["kept", "n_words", "word", "reference", "a.b"])
    )


def test_base_metrics_match_python_reference(judged):
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    expected = [compute_base_metrics(*row[:2]) for row in ROWS]
    assert_same_rows(judged, ["doc_id", *count_columns, "base_failed"], expected)


def test_rejects_only_low_quality_rows_and_base_rule_failures(judged):
    rejected_ids = [
        row[:1]
        for row in ROWS
        if row in LOW_QUALITY_ROWS or compute_base_metrics(*row[:2])[-1]
    ]
    assert_same_rows(judged.filter("NOT kept"), ["doc_id"], rejected_ids)


def test_query_plan_has_no_python_udfs_and_tokenizes_once(judged):
    plan = judged.filter("kept")._jdf.queryExecution().optimizedPlan().toString()
    assert "Python" not in plan
    assert plan.count("regexp_extract_all") == 1


def test_language_references_contain_common_words_and_apply_to_unseen_documents(spark):
    references_df = build_language_references(
        frame(spark, ROWS[:40]), common_words=8
    ).cache()
    (english,) = references_df.filter("lang = 'en'").collect()
    assert sorted(english.common_words) == sorted(FUNCTION_WORDS)
    assert [sum(english.word_shares), sum(english.class_shares)] == pytest.approx(
        [1, 1]
    )
    assert (
        evaluate_quality(frame(spark, LOW_QUALITY_ROWS), references_df)
        .filter("kept")
        .isEmpty()
    )
    references_df.unpersist()


def test_heavily_duplicated_text_does_not_dominate_language_reference(spark):
    # Synthetic test data with deliberately corrupted text.
    spam_rows = [(n, "the BUY!!! spam " * 200) for n in range(1000, 1100)]
    accepted_df = evaluate_quality(frame(spark, [*ROWS[:40], *spam_rows])).filter(
        "kept"
    )
    assert_same_rows(accepted_df, ["doc_id"], [row[:1] for row in ROWS[:40]])


def test_jensen_shannon_distance_ranges_from_zero_to_one(spark):
    distributions = [1.0, 0.0], [0.0, 1.0], [0.5, 0.5]
    distances = [
        jensen_shannon_distance(lit([1.0, 0.0]), lit(probs)) for probs in distributions
    ]
    distance_to_uniform = math.sqrt(1.5 - 0.75 * math.log2(3))
    assert list(spark.range(1).select(*distances).first()) == pytest.approx(
        [0, 1, distance_to_uniform]
    )


def test_verdicts_agree_with_held_out_labels(spark, medium_shop):
    labels_df = plans.read_table(spark, medium_shop, "labels")
    verdicts_df = plans.quality_verdicts(spark, medium_shop).join(labels_df, "doc_id")
    pass_rates_df = (
        verdicts_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(expr("avg(int(kept))"))
    )
    pass_rates = dict(pass_rates_df.collect())
    assert pass_rates[1] >= 0.99
    assert pass_rates[0] <= 0.25
