"""Joins and running aggregates that preserve parallelism under data skew."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    lit,
    spark_partition_id,
    xxhash64,
)

from shoptrail.sources.workspace import Materialized

HOT_KEY_SETTING = "spark.shoptrail.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
TASK_ROWS_SETTING = "spark.shoptrail.taskRows"
DEFAULT_TASK_ROWS = 250_000


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is split across multiple tasks."""
    return int(spark.conf.get(HOT_KEY_SETTING, None) or DEFAULT_HOT_KEY_ROWS)


def repartition_by_key(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition by ``key``, deriving the partition count from the upper bound ``row_count``.

    Adaptive query execution (AQE) sizes partitions by compressed bytes and never exceeds the
    session's shuffle partition count. Consecutive sorts and aggregations in one task need many
    times that size in memory.
    """
    spark = df.sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, None) or DEFAULT_TASK_ROWS)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / rows_per_task)
    )
    return df.repartition(num_partitions, key)


def mark_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Add an ``is_hot`` flag for keys above the hot key threshold. Null counts as a key.

    Only hot keys need a skew-handling branch in the query plan. If there are none, the flag is a
    literal and the optimizer prunes that branch.
    """
    key_counts = df.groupBy(col(key).alias("_hot_key")).agg(
        count("*").alias("_hot_rows")
    )
    hot_keys = Materialized(
        key_counts.filter(col("_hot_rows") > hot_key_rows(df.sparkSession))
    )
    if not hot_keys.rows:
        hot_keys.release()
        return df.withColumn("is_hot", lit(False))
    return (
        df.join(hot_keys.lookup, col(key).eqNullSafe(col("_hot_key")), "left")
        .withColumn("is_hot", isnotnull("_hot_rows"))
        .drop(*key_counts.columns)
    )


def sort_aggregate(
    df: DataFrame, keys: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """Run a ``groupBy`` tuned for sort-based aggregation, which Spark uses for structs and sets.

    The sort is fast only when keys differ in their first eight bytes, which values such as
    ``Visitor-17`` do not. Prepending a hash of the keys provides a distinct sort prefix.
    """
    return (
        df.groupBy(xxhash64(*keys).alias("_hash"), *keys).agg(*aggregates).drop("_hash")
    )


def skew_join(
    df: DataFrame, aggregated_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a DataFrame aggregated on the join keys.

    AQE splits a skewed partition only if both sides of the join come directly from a shuffle,
    which an aggregate on the join keys does not. The rebalance hint adds that shuffle. If the
    aggregate turns out to be small at runtime, it is broadcast instead.
    """
    return df.join(aggregated_df.hint("rebalance"), list(keys), how)


def with_group_total(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the per-key sum of ``value_col`` without shuffling all of a key's rows to one task.

    The input is used twice, so it is materialized to avoid recomputation.
    """
    materialized_df = Materialized(df).frame
    totals = materialized_df.groupBy(*keys).agg(F.sum(value_col).alias(output_col))
    return skew_join(materialized_df, totals, keys).select(*df.columns, output_col)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], places: int
) -> DataFrame:
    """Return the top ``places`` rows per key, with a 1-based rank in ``place``.

    Spark applies the limit in every task before the shuffle, so a hot key stays small.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).filter(col("place") <= places)


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    chunk: Column,
    order: Sequence[Column | str],
    aggregate: Callable[[str], Column],
    **values: Column,
) -> DataFrame:
    """Add the running ``aggregate`` of each named value over the key's preceding rows.

    Equivalent to a window over all preceding rows, without processing a whole key in one task.
    Rows are partitioned by ``chunk``, which must be non-decreasing along ``order``. Each chunk is
    pre-aggregated to one row, the running aggregate is computed over those rows, and the result is
    prepended to each chunk as a seed row. A key whose ``chunk`` is always null is not split.

    ``aggregate`` must be ``F.min``, ``F.max`` or ``F.sum``.
    """

    def build_running_aggs(
        partition_cols: Sequence[str], *order_cols: Column | str
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {name: aggregate(name).over(window) for name in values}

    chunked = df.withColumns({**values, "_chunk": chunk, "_is_row": lit(True)})
    seed_rows = (
        chunked.filter(isnotnull("_chunk"))
        .groupBy(*keys, "_chunk")
        .agg(*(aggregate(name).alias(name) for name in values))
        .withColumns({**build_running_aggs(keys, "_chunk"), "_is_row": lit(False)})
        .dropna("all", subset=list(values))
    )
    return (
        chunked.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(build_running_aggs([*keys, "_chunk"], "_is_row", *order))
        .filter("_is_row")
        .drop("_chunk", "_is_row")
    )


def assign_row_numbers(df: DataFrame, *order: str) -> Materialized:
    """Add a 1-based ``number`` by ``order`` to distinct rows, avoiding a single-partition window."""
    range_partitioned = df.repartitionByRange(*order).withColumn(
        "_range", spark_partition_id()
    )
    with Materialized(range_partitioned) as materialized:
        with_preceding_count = with_preceding_aggregates(
            materialized.frame, [], col("_range"), order, F.sum, _before=lit(1)
        )
        row_number = expr("coalesce(_before, 0) + 1 AS number")
        return Materialized(with_preceding_count.select(*df.columns, row_number))
