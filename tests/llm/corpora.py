"""Small synthetic corpora and helpers for the LLM operator tests."""

import os
import random
import re
from collections import Counter
from pathlib import Path

import pyarrow as pa
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

FUNCTION_WORDS = ["the", "of", "and", "to", "in", "is", "it", "for"]
SYLLABLES = [
    "ta",
    "ren",
    "mo",
    "sil",
    "ké",
    "du",
    "var",
    "pli",
    "on",
    "ü",
    "best",
    "ga",
]
SCHEMA = pa.schema(
    {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
)


def generate_text(seed, num_words):
    """Generate sentences of synthetic words, about a third of which are function words."""
    rng, words = random.Random(seed), []
    for i in range(num_words):
        synthetic_word = "".join(rng.choices(SYLLABLES, k=rng.randint(3, 5)))
        word = rng.choice(FUNCTION_WORDS) if rng.random() < 0.35 else synthetic_word
        words.append({0: word.capitalize(), 11: f"{word}."}.get(i % 12, word))
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def replace_words(text, *places):
    return " ".join(
        f"other{i}" if i in places else word for i, word in enumerate(split_words(text))
    )


# Covers nulls in every column, empty, blank and long texts, duplicate rows, and duplicate IDs.
EDGE_CASE_ROWS = [
    (9001, None, "en", "web"),
    (9002, "", "en", None),
    (9003, " \t\n\x0b\x0c\r ", None, "web"),
    (9004, "One", "xx", "books"),
    (9005, "Ünï çödé 😀 \x00 漢字 ÉÉ <s> <|endoftext|> ▁▁x", "en", ""),
    (9006, generate_text("long", 70_000), "en", "books"),
    (9007, generate_text("repeated", 90), "en", "web"),
    (9007, generate_text("repeated", 90), "en", "web"),
    (9008, generate_text("one version", 90), None, None),
    (9008, generate_text("another version", 90), "en", "web"),
    (None, generate_text("no id", 90), "en", "web"),
    (None, None, None, None),
    (-9009, generate_text("no id", 90), "en", "web"),
]


def frame(spark, rows, extra_columns=()):
    """Build a DataFrame from ``(doc_id, text[, lang, source])``, with optional extra columns."""
    records = [dict(zip(SCHEMA.names, (*row, "en", "web"))) for row in rows]
    docs = spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).coalesce(3)
    return docs.select("*", *(lit("clash").alias(name) for name in extra_columns))


def assert_same_rows(df, columns, expected):
    actual = df.select(*columns).toArrow().to_pylist()
    assert Counter(repr(tuple(row.values())) for row in actual) == Counter(
        map(repr, expected)
    )


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def load_reference_tokenizer():
    """Load the packing vocabulary with a library independent of the operators under test."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer
