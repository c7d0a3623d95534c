"""End-to-end tests for the corpus pipeline stages, including edge-case rows and empty input."""

from collections import Counter
from pathlib import Path
from unittest.mock import patch

import pytest

import corpus_pipeline
from shoptrail.llm.documents import materialize_with_cleanup
from tests.llm.corpora import EDGE_CASE_ROWS, frame, generate_text, split_words

BENCHMARK_QUESTION = generate_text("question", 30)
CLEAN_ROWS = [
    (n, generate_text(n, 80 + n), "en", ["web", "web", "news", "wiki"][n % 4])
    for n in range(80)
]
INJECTED_ROWS = [
    # Synthetic test data with deliberately corrupted text.
    (101, "%%% ".join(split_words(generate_text(101, 200)))),
    (102, generate_text(7, 87).replace(" ", "  ", 3)),
    (103, f"{generate_text(103, 60)} {BENCHMARK_QUESTION}"),
]


def create_documents_df(spark, folder, rows, extra_columns=()):
    frame(spark, rows, extra_columns).write.parquet(f"{folder}/documents.parquet")
    benchmark_df = frame(spark, [(1, BENCHMARK_QUESTION)]).selectExpr(
        "doc_id AS item_id", "text"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, place):
    extra_columns = [
        "kept",
        "row",
        "code",
        "overlaps",
        "epoch",
        "size",
        "text_id",
        "a.b",
    ]
    docs = create_documents_df(
        spark,
        place("data"),
        [*CLEAN_ROWS, *INJECTED_ROWS, *EDGE_CASE_ROWS],
        extra_columns,
    )
    columns = docs.columns
    ids_by_stage = [Counter(row.doc_id for row in docs.collect())]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_with_cleanup(stage(spark, docs, place("data"))).frame
        assert docs.columns == columns
        rows = docs.collect()
        assert {row[name] for row in rows for name in extra_columns} == {"clash"}
        ids_by_stage.append(Counter(row.doc_id for row in rows))

    input_ids, filtered_ids, deduplicated_ids, decontaminated_ids, mixed_ids = (
        ids_by_stage
    )
    assert input_ids - filtered_ids == Counter(
        [101, 9001, 9002, 9003, 9004, 9005, None]
    )
    assert filtered_ids - deduplicated_ids == Counter([102, 9007, None])
    assert deduplicated_ids - decontaminated_ids == Counter([103])
    assert mixed_ids.keys() <= decontaminated_ids.keys()
    assert mixed_ids[3] == 3

    sequences_df = corpus_pipeline.STAGES[-1][1](spark, docs, place("data")).select(
        "doc_ids"
    )
    packed_ids = Counter(
        doc_id for row in sequences_df.collect() for doc_id in row.doc_ids
    )
    assert packed_ids.pop(9006, 0) >= mixed_ids.pop(9006, 0)
    assert packed_ids == mixed_ids


def test_pipeline_handles_empty_corpus(spark, place):
    create_documents_df(spark, place("data"), [])
    assert corpus_pipeline.run(spark, place("data")).collect() == []


def test_failed_run_resumes_after_last_completed_stage(spark, place):
    create_documents_df(spark, place("data"), [*CLEAN_ROWS, *INJECTED_ROWS])
    with patch("corpus_pipeline.Mixture", side_effect=OSError), pytest.raises(OSError):
        corpus_pipeline.run(spark, place("data"), place("output"))
    with patch("corpus_pipeline.keep_quality", side_effect=AssertionError):
        sequences_df = corpus_pipeline.run(spark, place("data"), place("output"))

    packed_ids = {doc_id for row in sequences_df.collect() for doc_id in row.doc_ids}
    assert packed_ids and packed_ids <= {row[0] for row in CLEAN_ROWS}
    assert any(Path(place("output")).glob("packed-tokens-*/*.npz"))
