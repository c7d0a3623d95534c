"""Union and merge helpers for DataFrames. Merging changes into stored rows is idempotent."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames, matching columns by position."""
    return reduce(lambda left, right: left.union(right), dfs)


def _anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    other_keys = other.select(*(col(key).alias(f"_other_{key}") for key in keys))
    join_condition = [col(key).eqNullSafe(col(f"_other_{key}")) for key in keys]
    return df.join(other_keys, join_condition, "left_anti")


def upsert(stored: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``changes`` into ``stored``, matching ``keys`` with null-safe equality."""
    return _anti_join(stored, changes, keys).unionByName(changes)


def accumulate(
    stored: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    change_no: int,
) -> DataFrame:
    """Merge a numbered batch of ``changes`` into ``stored`` idempotently, using ``aggregates``.

    Batches are applied in sequence order. Each row records the last one applied in ``change_no``,
    so replaying a batch, even after a partial write, does not double-count.
    """
    already_applied = stored.filter(col("change_no") >= change_no)
    pending_changes = _anti_join(changes, already_applied, keys).withColumn(
        "change_no", lit(change_no)
    )
    grouped = stored.unionByName(pending_changes).groupBy(*keys)
    return grouped.agg(*aggregates, F.max("change_no").alias("change_no"))
