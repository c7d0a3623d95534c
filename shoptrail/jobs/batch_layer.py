"""Batch layer: exact metrics for recent hours, computed from the archive."""

import time
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.actions import COUNT_COLUMNS
from shoptrail.functions.times import HOUR_MS, SECOND_MS
from shoptrail.operators.metrics import LOOK_BACK_HOURS, count_actions_and_visitors
from shoptrail.schemas import CLICKS_VIEW, HOURLY_COUNTS_SCHEMA, PRODUCT_HOUR_KEYS
from shoptrail.sources.archive import Archive
from shoptrail.sources.rewrites import DeleteCallback
from shoptrail.sources.tables import Table

WriteMode = Literal["append", "replace"]

METRICS_VIEW = "batch_figures"


@dataclass(frozen=True)
class BatchResult:
    """Metrics from one batch run, cached until the session's next run or append to the archive."""

    figures: DataFrame

    @property
    def activity(self) -> DataFrame:
        """Action counts per product and hour."""
        return self.figures.select(*PRODUCT_HOUR_KEYS, *COUNT_COLUMNS)

    @property
    def visitors(self) -> DataFrame:
        """Exact unique visitors per product and hour."""
        return self.figures.select(*PRODUCT_HOUR_KEYS, "unique_visitors")


def get_batch_table(
    spark: SparkSession, path: str, discard: DeleteCallback | None = None
) -> Table:
    """Return the table that stores the batch layer's action counts."""
    return Table(spark, path, HOURLY_COUNTS_SCHEMA, ["timestamp_hour"], discard)


def register_recent_activity_view(
    archive: Archive, as_of: int | None = None, look_back_hours: int = LOOK_BACK_HOURS
) -> DataFrame:
    """Register the archive's recent hours, with all columns, as the ``activity`` temp view.

    Includes every hour that starts no earlier than ``look_back_hours`` before ``as_of``, which is
    in epoch seconds and defaults to now. Other partitions are pruned before file listing.
    """
    as_of = int(time.time()) if as_of is None else as_of
    recent_df = archive.read_from(as_of * SECOND_MS - look_back_hours * HOUR_MS)
    recent_df.createOrReplaceTempView(CLICKS_VIEW)
    return recent_df


def run_batch_layer(
    archive: Archive,
    output: Table,
    as_of: int | None = None,
    look_back_hours: int = LOOK_BACK_HOURS,
    mode: WriteMode = "append",
) -> BatchResult:
    """Aggregate recent hours and write the action counts to ``output``.

    :func:`register_recent_activity_view` selects the hours. ``append`` mode keeps the rows from
    every run; ``replace`` overwrites each hour's partition, so overlapping runs and reruns are
    safe. The run's input and result remain available as the ``activity`` and ``batch_figures``
    temp views.
    """
    write_counts = {"append": output.append, "replace": output.replace_partitions}[mode]
    # Dropping the view also unpersists the previous run's cached result.
    archive.spark.catalog.dropTempView(METRICS_VIEW)
    recent_df = register_recent_activity_view(archive, as_of, look_back_hours)
    result = BatchResult(count_actions_and_visitors(recent_df).persist())
    result.figures.createTempView(METRICS_VIEW)
    write_counts(result.activity)
    return result
