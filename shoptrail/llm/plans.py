"""Predefined plans that each apply one corpus operator to the tables in a dataset folder.

The folder contains ``documents.parquet`` and, for decontamination, ``benchmark.parquet``.
Vocabularies are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment
variable.
"""

import os
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, octet_length, sha2, size

from shoptrail.llm.decontamination import mark_contamination
from shoptrail.llm.documents import text_or_empty, split_words
from shoptrail.llm.licenses import scan_licenses
from shoptrail.llm.mixing import Mixture, MixConfig
from shoptrail.llm.packing import read_packed_shards, write_packed_shards
from shoptrail.llm.quality import evaluate_quality
from shoptrail.llm.simhash import find_near_duplicate_groups
from shoptrail.llm.substring_dedup import remove_repeated_words
from shoptrail.llm.suffix_dedup import remove_repeated_bytes
from shoptrail.llm.token_counts import count_tokens
from shoptrail.llm.vocabulary import Vocabulary
from shoptrail.sources.workspace import Workspace

COUNTING_MODEL = "piece_bpe_32k.model"
PACKING_VOCABULARY = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 4096
TIER_WEIGHTS = (5, 2, 1)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from a dataset folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tiered_weights(sources: list[str | None]) -> list[int]:
    """Assign the weights 5, 2 and 1 to sources in round-robin order."""
    return list(islice(cycle(TIER_WEIGHTS), len(sources)))


def _resolve_tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    """Return a tokenizer file's URI. A path without a scheme is local to the driver."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return (
        f"{folder}/{name}"
        if ":/" in folder
        else f"file:{os.path.abspath(folder)}/{name}"
    )


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, output: str | None = None
) -> DataFrame:
    """Write packed shards and return their sequences.

    Shards are written to a new folder under ``output``, which defaults to the session's shared
    folder.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary.load(
        spark, _resolve_tokenizer_path(PACKING_VOCABULARY, tokenizer_dir)
    )
    folder = Workspace(spark, "packed-tokens", parent=output).root
    write_packed_shards(docs, vocabulary, folder)
    return read_packed_shards(spark, folder)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license matches and the ``license`` of the best match."""
    return scan_licenses(read_table(spark, data_dir)).select(
        "doc_id", "license", "license_matches"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into shards of 2,048-token training sequences and read them back."""
    return pack_documents(read_table(spark, data_dir), tokenizer_dir)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum ID in its near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count in a corpus-sized mix with tiered weights."""
    return Mixture(read_table(spark, data_dir), MixConfig(tiered_weights)).report()


REPEATED_WORD_SPANS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS words
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20
), repeats AS (
    SELECT doc_id, place FROM windows
    QUALIFY row_number() OVER (PARTITION BY words ORDER BY doc_id, place) > 1
), removed AS (
    SELECT doc_id, unnest(range(place, place + 20)) AS place FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM places ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


def repeated_word_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing previously seen 20-word sequences."""
    deduplicated_text = array_join(split_words(col("kept_text")), " ")
    return remove_repeated_words(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(deduplicated_text, 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag those over the 4,096-token context length."""
    model_path = _resolve_tokenizer_path(COUNTING_MODEL, tokenizer_dir)
    return count_tokens(read_table(spark, data_dir), model_path).select(
        "doc_id",
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def repeated_byte_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 400-byte substrings that occur more than once."""
    return remove_repeated_bytes(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluate_quality(read_table(spark, data_dir)).select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "char_distance",
        "word_distance",
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and its overlaps with benchmark items."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    flagged_df = mark_contamination(read_table(spark, data_dir), benchmark_df)
    return flagged_df.select("doc_id", "contaminated", "overlaps")
