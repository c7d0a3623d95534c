"""Helpers for reading document columns and joining computed results back to their source rows."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    row_number,
    xxhash64,
)

from shoptrail.llm.arrays import iter_text_slices
from shoptrail.settings import default_settings
from shoptrail.sources.workspace import Materialized

# In Spark regexes, whitespace means the space character and the range from tab to carriage return.
WORD_PATTERN = r"\S+"
ROW_KEY_COLUMNS = ("text_id", "text_tag")

_MAX_DOC_ID = (1 << 63) - 1
_UNCOMPRESSED_CACHE_CONF = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 sequences replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty())


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def doc_id_nulls_last() -> Column:
    """Return ``doc_id`` with nulls replaced by the maximum bigint so that they sort last."""
    return coalesce(col("doc_id").cast("bigint"), lit(_MAX_DOC_ID))


def row_key(*extra_cols: str) -> list[Column]:
    """Build :data:`ROW_KEY_COLUMNS`: the ID and a hash that distinguishes rows with the same ID."""
    return [
        doc_id_nulls_last().alias(ROW_KEY_COLUMNS[0]),
        xxhash64("text", *extra_cols).alias(ROW_KEY_COLUMNS[1]),
    ]


def make_temp_column_names(docs: DataFrame, *names: str) -> list[str]:
    """Return temporary column names, padded longer than any in ``docs`` to avoid collisions."""
    padding = "_" * max(map(len, docs.columns))
    return [padding + name for name in names]


def join_on_row_key(
    docs: DataFrame, results: DataFrame, *extra_cols: str, how: str = "left"
) -> DataFrame:
    """Join documents to ``results``, which must contain their :func:`row_key` columns."""
    key_cols = make_temp_column_names(docs, *ROW_KEY_COLUMNS)
    keyed_docs = docs.withColumns(dict(zip(key_cols, row_key(*extra_cols))))
    result_cols = [name for name in results.columns if name not in ROW_KEY_COLUMNS]
    results = results.withColumnsRenamed(dict(zip(ROW_KEY_COLUMNS, key_cols)))
    return keyed_docs.drop(*result_cols).join(results, key_cols, how).drop(*key_cols)


def select_by_row_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose :func:`row_key` is in ``keys``, deduplicated by that key."""
    *key_cols, row_number_col = make_temp_column_names(docs, *ROW_KEY_COLUMNS, "place")
    return (
        docs.withColumns(dict(zip(key_cols, row_key())))
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(*key_cols).orderBy(key_cols[0])),
        )
        .filter(col(row_number_col) == 1)
        .join(keys.select(*ROW_KEY_COLUMNS).toDF(*key_cols), key_cols, "left_semi")
        .drop(*key_cols, row_number_col)
    )


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``kernel`` in small slices. The text column must be first."""

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = [
            kernel(*(column[row_slice] for column in columns))
            for row_slice in iter_text_slices(columns[0])
        ]
        return pa.concat_arrays(chunks)

    return arrow_udf(apply, return_type)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which writes delete their shuffle files without waiting for the next GC."""
    return default_settings(spark, _SHUFFLE_CLEANUP_CONF)


def materialize_with_cleanup(df: DataFrame, **metrics: Column) -> Materialized:
    """Materialize a DataFrame to shared storage and delete its upstream shuffle files."""
    with eager_shuffle_cleanup(df.sparkSession):
        return Materialized(df, **metrics)


@contextmanager
def on_local_disks(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a large DataFrame on executor disks until exit. Lost partitions are recomputed."""
    with default_settings(df.sparkSession, _UNCOMPRESSED_CACHE_CONF):
        df.persist(StorageLevel.DISK_ONLY)
        try:
            df.count()
            yield df
        finally:
            df.unpersist(blocking=True)
